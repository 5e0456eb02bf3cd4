"""Changes between two made-up versions of a table, applied back to the earlier one."""

import random

from bibliotheca.operators.changes import change_feed

SCHEMA = "id bigint, b string, a bigint"


def test_changes_lead_from_one_version_to_the_other(spark):
    draw = random.Random(4)
    version = lambda: {i: (draw.choice(["x", "y", None]), draw.choice([1, None])) for i in draw.sample(range(80), 50)}
    old, new = version(), version()
    frame = lambda rows: spark.createDataFrame([(i, *r) for i, r in rows.items() for _ in range(1 + i % 2)] + [(None, "lost", 1)], SCHEMA)
    got = change_feed(frame(old), frame(new)).collect()
    result = dict(old)
    for r in got:
        if r.change == "deleted":
            assert result.pop(r.id) == (r.b, r.a)
        else:
            assert (r.id in old) == (r.change == "updated")
            assert r.changed_columns == ([c for c, k in (("a", 1), ("b", 0)) if old[r.id][k] != new[r.id][k]] if r.id in old else [])
            result[r.id] = (r.b, r.a)
    assert result == new and len(got) == len({r.id for r in got}) == sum(old.get(i) != new.get(i) or (i in old) != (i in new) for i in {*old, *new})
    assert change_feed(frame(old), frame(old)).count() == 0
