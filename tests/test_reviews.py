"""Review stage parsing, projection and flattening."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bibliotheca.operators import reviews as R
from bibliotheca.sources.stage import documents_of, parse_bodies, stage_listing, staged_files
from tests import review_reference as ref
from tests.helpers import data_dir, normalise

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)

# Made-up review documents for the test, covering the dirty shapes of real deliveries.
DOC_FULL = ('{"book_id": 7, "isbn": "978-1", "title": "T", "export_batch_id": "export-2026-01", '
            '"generated_at": "2026-01-01T08:00:00", "extra": 1, "reviews": ['
            '{"review_id": "R1", "reviewer_name": "Ana", "rating": 4.5, "comment": "c", "submitted_at": "2025-12-30", '
            '"verified_loan": true, "tags": ["a", "b"]},'
            '{"review_id": "R2", "reviewer_name": "Luis", "rating": "4", "tags": []},'
            '{"review_id": "R3", "rating": 3, "tags": null},'
            '{"review_id": "R4", "rating": 0.5}]}')
DOC_NO_REVIEWS = '{"book_id": 8, "isbn": "x"}'
DOC_EMPTY_REVIEWS = '{"book_id": 9, "reviews": []}'


def deliveries(spark, rows):
    return spark.createDataFrame(
        [(n, T0 + dt.timedelta(hours=i), len(b.encode()), b) for i, (n, b) in enumerate(rows)],
        "file_name string, landed_at timestamp_ntz, size_bytes bigint, body string")


def test_flatten_dirty_shapes(spark):
    d = deliveries(spark, [("a.json", f"[{DOC_FULL}, {DOC_NO_REVIEWS}, {DOC_EMPTY_REVIEWS}]")])
    docs = documents_of(parse_bodies(d))
    rows = R.flatten_review_tags(docs).orderBy("review_id", "tag").collect()
    got = [(r.review_id, r.rating, r.tag) for r in rows]
    # R1 has two tags; empty, null and missing tags keep one untagged row; 4.5 -> 5, "4" -> 4, 0.5 -> 1.
    assert got == [("R1", 5, "a"), ("R1", 5, "b"), ("R2", 4, None), ("R3", 3, None), ("R4", 1, None)]
    r1 = rows[0]
    assert r1.book_id == 7 and r1.generated_at == dt.datetime(2026, 1, 1, 8) and r1.verified_loan is True
    assert r1.submitted_at == dt.date(2025, 12, 30)
    assert R.flatten_reviews(docs).count() == 4
    proj = R.variant_project(docs).orderBy("book_id").collect()
    assert [p.book_id for p in proj] == [7, 8, 9]
    assert proj[1].reviews_array is None


def test_uncastable_rating_fails(spark):
    bad = '[{"book_id": 1, "reviews": [{"review_id": "X", "rating": "x"}]}]'
    docs = documents_of(parse_bodies(deliveries(spark, [("b.json", bad)])))
    with pytest.raises(Exception):
        R.flatten_reviews(docs).collect()


def test_body_shapes(spark):
    two_roots = '[{"book_id": 1}]\n[{"book_id": 2}, {"book_id": 3}]'
    d = deliveries(spark, [("array.json", '[{"book_id": 1}]'), ("object.json", '{"book_id": 5}'),
                           ("two.json", two_roots), ("empty.json", " [ ] "),
                           ("truncated.json", '[{"book_id": 1, "reviews": [{"review_id'),
                           ("comma.json", '{"book_id": 1}, {"book_id": 2}'), ("blank.json", "  ")])
    p = {r.file_name: r for r in parse_bodies(d).collect()}
    assert len(p["array.json"].documents) == 1 and p["array.json"].parse_error is None
    assert len(p["object.json"].documents) == 1
    assert len(p["two.json"].documents) == 3 and p["two.json"].parse_error is None
    assert p["empty.json"].documents == [] and p["empty.json"].parse_error is None
    for bad in ("truncated.json", "comma.json", "blank.json"):
        assert p[bad].documents is None and p[bad].parse_error


def _extract(scale):
    t = pq.read_table(f"{data_dir(scale)}/review_files.parquet").to_pylist()
    return t


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_flatten_matches_python_reading(spark, scale):
    rows = _extract(scale)
    docs = [doc for _, _, doc in ref.doc_rows(ref.staged(rows))]
    want = ref.flatten_review_tags(docs)
    d = spark.read.parquet(f"{data_dir(scale)}/review_files.parquet")
    got = R.flatten_review_tags(documents_of(parse_bodies(staged_files(d)))).collect()
    assert normalise(got) == normalise(want)
    # Law: each review yields max(1, number of tags) rows.
    expected_rows = sum(max(1, len(r["tags"]) if isinstance(r.get("tags"), list) else 0)
                        if isinstance(r, dict) else 1 for doc in docs for r in ref.reviews_of(doc))
    assert len(got) == expected_rows


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_review_reports_match_python_reading(spark, scale):
    rows = _extract(scale)
    d = spark.read.parquet(f"{data_dir(scale)}/review_files.parquet")
    docs_lineage = ref.doc_rows(ref.staged(rows))
    spark_docs = documents_of(parse_bodies(staged_files(d)))

    # book_rating_summary: latest occurrence per review, then per book.
    best = {}
    for fn, la, doc in docs_lineage:
        for r in ref.reviews_of(doc):
            rid = ref.text(ref.get(r, "review_id"))
            if rid is None:
                continue
            key = (la, fn)
            if rid not in best or key > best[rid][0]:
                best[rid] = (key, ref.whole(ref.get(doc, "book_id")), ref.whole(ref.get(r, "rating")))
    per_book = defaultdict(list)
    for _, b, rating in best.values():
        per_book[b].append(rating)
    want = []
    for b, rs in per_book.items():
        rated = [x for x in rs if x is not None]
        want.append((b, len(rs), len(rated), sum(rated) / len(rated) if rated else None,
                     min(rated) if rated else None, max(rated) if rated else None))
    assert normalise(R.book_rating_summary(spark_docs).collect()) == normalise(want)

    # tag_frequency
    flat = ref.flatten_review_tags([doc for _, _, doc in docs_lineage])
    tags = defaultdict(lambda: (set(), set()))
    for row in flat:
        if row[-1] is not None:
            if row[5] is not None:
                tags[row[-1]][0].add(row[5])
            if row[0] is not None:
                tags[row[-1]][1].add(row[0])
    want = [(t, len(a), len(b)) for t, (a, b) in tags.items()]
    assert normalise(R.tag_frequency(R.flatten_review_tags(spark_docs)).collect()) == normalise(want)

    # approx_distinct_reviewers_per_book: within the stated error of the exact count.
    exact = defaultdict(set)
    for b, _, name, _ in ref.flatten_reviews([doc for _, _, doc in docs_lineage]):
        if name is not None:
            exact[b].add(name)
    est = {r.book_id: r.reviewers_estimate for r in R.approx_distinct_reviewers(spark_docs).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[b] - len(n)) <= max(1, 0.05 * len(n)) for b, n in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[b] - len(n)) <= max(2, 0.2 * len(n)) for b, n in exact.items())


def test_repeated_deliveries_and_lateness(spark):
    s = DOC_FULL
    changed = s.replace('"comment": "c"', '"comment": "changed"')
    late = T0 + dt.timedelta(days=3)
    d = spark.createDataFrame(
        [("x.json", T0, 1, f"[{s}]"), ("x_copia.json", T0 + dt.timedelta(hours=5), 1, f"[{s}]"),
         ("y.json", T0, 1, f"[{changed}]"), ("y.json", late, 1, f"[{changed}]"), ("bad.json", T0, 1, "[{")],
        "file_name string, landed_at timestamp_ntz, size_bytes bigint, body string")
    got = {r.review_id: r for r in R.repeated_review_deliveries(d).collect()}
    assert set(got) == {"R1", "R2", "R3", "R4"}
    assert got["R1"].deliveries == 4 and got["R1"].files == 3 and got["R1"].changed is True
    assert got["R2"].changed is False and got["R2"].last_landed_at == late
    lat = R.batch_arrival_lateness(d).collect()
    assert len(lat) == 1
    row = lat[0]
    assert row.export_batch_id == "export-2026-01" and row.deliveries == 4 and row.documents == 4
    # generated 08:00, landed three days and two hours later
    assert row.max_lag_days == 3
    listing = {r.name: r for r in stage_listing(d).collect()}
    assert listing["y.json"].last_modified == late and len(listing) == 4


def test_isbn_mismatch(spark):
    books = spark.createDataFrame([(7, "978-1", "T"), (8, None, "U")], "id bigint, isbn string, title string")
    body = ('[{"book_id": 7, "isbn": "9781"}, {"book_id": 7, "isbn": "978-2"}, {"book_id": 8, "isbn": "1"},'
            ' {"book_id": 99, "isbn": "5"}, {"book_id": 7, "isbn": "978 2"}]')
    docs = documents_of(parse_bodies(deliveries(spark, [("z.json", body)])))
    got = sorted((r.book_id, r.isbn, r.catalog_isbn, r.documents)
                 for r in R.review_isbn_mismatch(docs, books).collect())
    assert got == [(7, "978 2", "978-1", 1), (7, "978-2", "978-1", 1), (99, "5", None, 1)]


def test_reconciliation_and_sample(spark):
    docs = documents_of(parse_bodies(deliveries(spark, [("a.json", f"[{DOC_FULL}, {DOC_NO_REVIEWS}]")])))
    staging = R.staging_rows(docs, "2026-01-02 00:00:00")
    counts = R.load_reconciliation_counts(docs, staging).collect()[0]
    assert (counts.raw_documents, counts.distinct_reviews, counts.flattened_rows) == (2, 4, 5)
    sample = R.untagged_sample(staging).collect()
    assert [r.review_id for r in sample] == ["R2", "R3", "R4"] and all(r.tag is None for r in sample)
    top = R.top_rated_books(R.book_rating_summary(docs.withColumn("file_name", F.lit("a"))
                                                  .withColumn("landed_at", F.lit(T0))),
                            spark.createDataFrame([(7, "T")], "id bigint, title string"), min_reviews=1, k=5)
    assert [(r.rank, r.book_id, r.title, r.rated) for r in top.collect()] == [(1, 7, "T", 4)]


def test_document_reports_match_python_reading(spark):
    import json

    scale = "sf0.01"
    rows = _extract(scale)
    d = spark.read.parquet(f"{data_dir(scale)}/review_files.parquet")
    staged_docs = [doc for _, _, doc in ref.doc_rows(ref.staged(rows))]
    spark_docs = documents_of(parse_bodies(staged_files(d)))

    def head(doc):
        ga = ref.get(doc, "generated_at")
        return (ref.whole(ref.get(doc, "book_id")), ref.text(ref.get(doc, "isbn")), ref.text(ref.get(doc, "title")),
                ref.text(ref.get(doc, "export_batch_id")), dt.datetime.fromisoformat(ga) if ga else None)

    got = R.variant_project(spark_docs).drop("reviews_array").collect()
    assert normalise(got) == normalise([head(doc) for doc in staged_docs])

    books = spark.read.parquet(f"{data_dir(scale)}/books.parquet")
    catalog = {r.id: r.isbn for r in books.collect()}
    norm = lambda x: None if x is None else x.replace("-", "").replace(" ", "")
    mism = defaultdict(int)
    for doc in staged_docs:
        b, isbn = head(doc)[:2]
        if b not in catalog or (catalog[b] is not None and norm(isbn) != norm(catalog[b])):
            mism[(b, isbn, catalog.get(b))] += 1
    want = [(b, i, c, n) for (b, i, c), n in mism.items()]
    assert normalise(R.review_isbn_mismatch(spark_docs, books).collect()) == normalise(want)

    # every well-formed delivery, not only the latest per name
    all_docs = ref.doc_rows(rows)
    occ = defaultdict(list)
    for fn, la, doc in all_docs:
        for r in ref.reviews_of(doc):
            rid = ref.text(ref.get(r, "review_id"))
            if rid is not None:
                occ[rid].append((fn, la, json.dumps(r, sort_keys=True)))
    want = []
    for rid, xs in occ.items():
        deliveries = {(fn, la) for fn, la, _ in xs}
        if len(deliveries) > 1:
            want.append((rid, len(deliveries), len({fn for fn, _, _ in xs}), min(la for _, la, _ in xs),
                         max(la for _, la, _ in xs), len({c for _, _, c in xs}) > 1))
    assert normalise(R.repeated_review_deliveries(d).collect()) == normalise(want)

    per = defaultdict(lambda: [0, None])
    for fn, la, doc in all_docs:
        h = head(doc)
        k = (fn, la, h[3])
        per[k][0] += 1
        if h[4] is not None and (per[k][1] is None or h[4] < per[k][1]):
            per[k][1] = h[4]
    batches = defaultdict(list)
    for (fn, la, b), (n, gen) in per.items():
        batches[b].append((la, n, None if gen is None else (la - gen)))
    want = []
    for b, xs in batches.items():
        lags = [x[2] for x in xs if x[2] is not None]
        want.append((b, len(xs), sum(x[1] for x in xs), min(x[0] for x in xs), max(x[0] for x in xs),
                     (max(lags) // dt.timedelta(days=1)) if lags else None))
    assert normalise(R.batch_arrival_lateness(d).collect()) == normalise(want)


def test_reviewer_estimate_accuracy_at_large_counts(spark):
    # Made-up reviews: 200 books with 1,000 to 10,950 distinct reviewer names each.
    n = F.col("id")
    book = (n % 200).alias("book_id")
    rows = spark.range(0, 1_200_000).select(book, F.concat(F.lit("name-"), (n % 11_000).cast("string")).alias("r"))
    rows = rows.where((F.col("r").substr(6, 10).cast("int")) < 1_000 + F.col("book_id") * 50)
    docs = rows.select(F.parse_json(F.to_json(F.struct(
        F.col("book_id"), F.array(F.struct(F.col("r").alias("reviewer_name"))).alias("reviews")))).alias("raw_data"))
    est = {r.book_id: r.reviewers_estimate for r in R.approx_distinct_reviewers(docs).collect()}
    exact = {r.book_id: r.n for r in rows.groupBy("book_id").agg(F.countDistinct("r").alias("n")).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[b] - exact[b]) <= max(1, 0.05 * exact[b]) for b in exact)
    assert close >= 0.95 * len(exact)
    assert all(abs(est[b] - exact[b]) <= max(2, 0.2 * exact[b]) for b in exact)
