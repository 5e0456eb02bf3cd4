"""Every job that has reference SQL returns exactly the SQL's rows (as a multiset)."""

import pytest

from bibliotheca.plans import extract_jobs
from bibliotheca.reference_sql import REFERENCE_SQL
from tests.helpers import data_dir, diff, duck, same


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(extract_jobs, name)(spark, folder).collect()
    want = duck(folder).execute(REFERENCE_SQL[name]).fetchall()
    assert same(got, want), diff(got, want)


def test_odd_rows(spark):
    """The small extract with nulls, repeated rows and repeated keys gives the same answers."""
    folder = data_dir("odd")
    con = duck(folder)
    bad = []
    for name in sorted(REFERENCE_SQL):
        got = getattr(extract_jobs, name)(spark, folder).collect()
        want = con.execute(REFERENCE_SQL[name]).fetchall()
        if not same(got, want):
            bad.append((name, diff(got, want, 3)))
    assert not bad, bad
