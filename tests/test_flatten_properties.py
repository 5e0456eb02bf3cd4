"""Property test: flattening random review documents matches the plain Python reading."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings, strategies as st

from bibliotheca.operators import reviews as R
from bibliotheca.sources.stage import documents_of, parse_bodies
from tests import review_reference as ref
from tests.helpers import normalise

MISSING = object()

# Made-up review documents for the test, with the dirty shapes deliveries carry.
tags = st.one_of(st.just(MISSING), st.none(), st.just([]), st.just("not-a-list"),
                 st.lists(st.text(alphabet="abcñé -", min_size=0, max_size=6), min_size=1, max_size=3))
rating = st.one_of(st.just(MISSING), st.none(), st.integers(1, 5), st.sampled_from([0.5, 2.5, 3.5, 4.5]),
                   st.sampled_from(["1", "4", "5"]))
review = st.fixed_dictionaries({
    "review_id": st.one_of(st.none(), st.from_regex(r"REV-[0-9]{3}", fullmatch=True)),
    "reviewer_name": st.one_of(st.none(), st.text(alphabet="AnaLuísÑ ", max_size=8)),
    "rating": rating, "tags": tags,
    "verified_loan": st.one_of(st.just(MISSING), st.booleans()),
    "extra": st.one_of(st.just(MISSING), st.integers()),
})
reviews = st.one_of(st.just(MISSING), st.none(), st.just([]), st.just({"a": 1}), st.lists(review, max_size=4))
document = st.fixed_dictionaries({
    "book_id": st.one_of(st.integers(0, 10_000), st.sampled_from([1.5, "42"])),
    "isbn": st.one_of(st.just(MISSING), st.text(alphabet="0123456789-", max_size=5)),
    "generated_at": st.one_of(st.just(MISSING), st.just("2026-01-01T08:00:00")),
    "reviews": reviews,
})


def clean(o):
    if isinstance(o, dict):
        return {k: clean(v) for k, v in o.items() if v is not MISSING}
    if isinstance(o, list):
        return [clean(v) for v in o]
    return o


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(document, max_size=4), min_size=1, max_size=4))
def test_flatten_matches_python(spark, files):
    bodies = [json.dumps(clean(f), ensure_ascii=False, indent=1) for f in files]
    d = spark.createDataFrame(
        [(f"f{i}.json", dt.datetime(2026, 1, 1, i), len(b), b) for i, b in enumerate(bodies)],
        "file_name string, landed_at timestamp_ntz, size_bytes bigint, body string")
    docs = [doc for b in bodies for doc in ref.documents(b)]
    got = R.flatten_review_tags(documents_of(parse_bodies(d))).collect()
    assert normalise(got) == normalise(ref.flatten_review_tags(docs))
    assert len(got) == sum(max(1, len(r["tags"]) if isinstance(r.get("tags"), list) else 0)
                           for doc in docs for r in ref.reviews_of(doc))
