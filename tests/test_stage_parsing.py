"""Which review bodies are well formed, and loads that hold no rows. The bodies are made up for the test, some broken on purpose."""

import datetime as dt

from bibliotheca.functions.json_values import split_documents
from bibliotheca.plans import review_ingest
from bibliotheca.sources.stage import parse_bodies

GOOD = {'[{"book_id":1}]': 1, '{"book_id":1}': 1, "[]": 0, '[{"a":1}]\n[{"a":2},{"a":3}]': 3, '[{"a":1,"a":2}, 3]': 2, '  [{"a":"]"}]  ': 1}
BAD = ['[{"book_id":1}]]', '[{"book_id":1}] ] garbage', '{"book_id":1}]', '[{"book_id":1}', "", '[1],"end":1}', '[1]],"values":[2']


def deliveries(spark, bodies):
    rows = [(f"f{i}", dt.datetime(2026, 1, 1), len(b), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, size_bytes long, body string")


def test_only_whole_bodies_are_well_formed(spark):
    parsed = parse_bodies(deliveries(spark, [*GOOD, *BAD])).selectExpr("body", "parse_error", "size(documents) as n").collect()
    assert {r.body: r.n for r in parsed if r.parse_error is None} == GOOD


def test_a_file_too_large_for_a_variant_is_split_into_documents():
    document = '{"comment":"' + "x" * 1_000_000 + '"}'
    assert split_documents("[" + ",\n".join([document] * 140) + "]") == ([document] * 140, None)


def test_a_load_without_rows_leaves_the_table_readable(spark, tmp_path):
    table = str(tmp_path / "raw")
    empty = parse_bodies(review_ingest._with_hash(deliveries(spark, [])))
    for _ in range(2):
        pending = review_ingest.write_pending(review_ingest.raw_rows_with_lineage(empty, dt.datetime(2026, 1, 1)), table)
        assert review_ingest.commit(spark, pending, table) == 0
        assert review_ingest.read_raw(spark, table).count() == 0


def test_a_malformed_file_is_set_aside_whatever_its_size(spark):
    bodies = ['[{"a":"%s"}, NaN]' % ("x" * n) for n in (9, 17_000_000)] + ['[{"a":"x"}, tru]', '[{"a":"x"}, -Infinity]']
    errors = [r.parse_error for r in parse_bodies(deliveries(spark, bodies)).select("parse_error").collect()]
    assert all(e.startswith("malformed JSON") for e in errors)
