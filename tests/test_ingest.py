"""Batch, quarantine and incremental loads of the review stage, and the hourly job."""

import datetime as dt

import pytest

from bibliotheca.plans.hourly_refresh import hourly_review_job
from bibliotheca.plans.review_ingest import (IngestError, quarantine_ingest, raw_ingest, read_quarantine,
                                             read_raw, staging_refresh)
from bibliotheca.session import work_dir
from bibliotheca.sources.snapshots import read_snapshot
from bibliotheca.streaming.review_ingest import incremental_ingest

T0 = dt.datetime(2026, 3, 1, 9, 15)
GOOD = '[{"book_id": 1, "reviews": [{"review_id": "A", "rating": 5, "tags": ["x"]}]}]'
GOOD2 = '[{"book_id": 2, "reviews": [{"review_id": "B", "rating": 4}]}]'
BAD = '[{"book_id": 3, "reviews": [{"review_id": "C"'
SCHEMA = "file_name string, landed_at timestamp_ntz, size_bytes bigint, body string"


def land(spark, rows):
    return spark.createDataFrame([(n, t, len(b), b) for n, t, b in rows], SCHEMA)


def test_raw_ingest_is_all_or_nothing(spark):
    raw = work_dir(spark, "raw")
    d = land(spark, [("a.json", T0, GOOD), ("b.json", T0, BAD)])
    with pytest.raises(IngestError):
        raw_ingest(d, raw, "2026-03-02 00:00:00")
    assert read_raw(spark, raw).count() == 0
    # The later delivery of b.json repairs it: the stage holds only the latest one.
    fixed = d.unionByName(land(spark, [("b.json", T0 + dt.timedelta(days=1), GOOD2)]))
    assert raw_ingest(fixed, raw, "2026-03-02 00:00:00") == 2
    rows = read_raw(spark, raw).collect()
    assert sorted(r._stg_file_name for r in rows) == ["a.json", "b.json"]
    assert {r._stg_loaded_at for r in rows} == {dt.datetime(2026, 3, 2)}


def test_quarantine_loads_the_rest(spark):
    root = work_dir(spark, "q")
    d = land(spark, [("a.json", T0, GOOD), ("b.json", T0, BAD), ("c.json", T0, "[]")])
    assert quarantine_ingest(d, f"{root}/raw", "2026-03-02 00:00:00") == 1
    q = read_quarantine(spark, f"{root}/raw").collect()
    assert [(r.file_name, bool(r.error)) for r in q] == [("b.json", True)]
    staging_refresh(spark, f"{root}/raw", f"{root}/staging", "2026-03-03 00:00:00")
    s = read_snapshot(spark, f"{root}/staging").collect()
    assert [(r.review_id, r.tag) for r in s] == [("A", "x")]
    staging_refresh(spark, f"{root}/raw", f"{root}/staging", "2026-03-03 00:00:00")
    assert read_snapshot(spark, f"{root}/staging").count() == 1


def test_incremental_ingest(spark):
    root = work_dir(spark, "stream")
    log, raw, ck = f"{root}/log", f"{root}/raw", f"{root}/ck"
    land(spark, [("a.json", T0, GOOD)]).write.mode("append").parquet(log)
    incremental_ingest(spark, log, raw, ck)
    assert read_raw(spark, raw).count() == 1
    incremental_ingest(spark, log, raw, ck)                       # rerun: nothing new
    assert read_raw(spark, raw).count() == 1
    # exact re-delivery adds nothing; a changed body under a loaded name loads again
    land(spark, [("a.json", T0 + dt.timedelta(hours=2), GOOD),
                 ("a.json", T0 + dt.timedelta(hours=3), GOOD2)]).write.mode("append").parquet(log)
    incremental_ingest(spark, log, raw, ck)
    assert read_raw(spark, raw).count() == 2
    # an hour with a malformed delivery commits nothing of it; earlier hours stay
    land(spark, [("b.json", T0 + dt.timedelta(hours=5), GOOD2),
                 ("c.json", T0 + dt.timedelta(hours=6), BAD),
                 ("d.json", T0 + dt.timedelta(hours=6), GOOD)]).write.mode("append").parquet(log)
    with pytest.raises(IngestError):
        incremental_ingest(spark, log, raw, ck)
    names = sorted(r._stg_file_name for r in read_raw(spark, raw).collect())
    assert names == ["a.json", "a.json", "b.json"]
    with pytest.raises(IngestError):                               # a restart stops at the same file
        incremental_ingest(spark, log, raw, ck)
    assert read_raw(spark, raw).count() == 3


def test_hourly_job_logs_and_skips(spark):
    root = work_dir(spark, "hourly")
    log, raw, stg, ck, runs = (f"{root}/{x}" for x in ("log", "raw", "staging", "ck", "runs"))
    land(spark, [("a.json", T0, GOOD)]).write.mode("append").parquet(log)
    assert hourly_review_job(spark, log, raw, stg, ck, runs, scheduled_time=dt.datetime(2026, 3, 1, 10))
    assert read_snapshot(spark, stg).count() == 1
    land(spark, [("b.json", T0 + dt.timedelta(hours=1), BAD)]).write.mode("append").parquet(log)
    assert not hourly_review_job(spark, log, raw, stg, ck, runs, scheduled_time=dt.datetime(2026, 3, 1, 11))
    assert read_snapshot(spark, stg).count() == 1 and read_raw(spark, raw).count() == 1
    r = spark.read.parquet(runs).orderBy("run_id").collect()
    assert [(x.name, x.state) for x in r] == [("TASK_INGEST_REVIEWS", "SUCCEEDED"), ("TASK_FLATTEN_REVIEWS", "SUCCEEDED"),
                                              ("TASK_INGEST_REVIEWS", "FAILED"), ("TASK_FLATTEN_REVIEWS", "SKIPPED")]
    assert r[3].completed_time is None and "b.json" in r[2].error_message
    from bibliotheca.operators.tasks import run_history_by_name, run_history_latest
    latest = run_history_latest(spark.read.parquet(runs), 3).collect()
    assert [(x.rank, x.name, x.state) for x in latest] == [
        (1, "TASK_FLATTEN_REVIEWS", "SKIPPED"), (2, "TASK_INGEST_REVIEWS", "FAILED"), (3, "TASK_FLATTEN_REVIEWS", "SUCCEEDED")]
    assert run_history_by_name(spark.read.parquet(runs), ["TASK_INGEST_REVIEWS"]).count() == 2


def test_hourly_job_logs_every_run_after_a_malformed_first_hour(spark):
    root = work_dir(spark, "first-hour")
    log, raw, stg, ck, runs = (f"{root}/{x}" for x in ("log", "raw", "staging", "ck", "runs"))
    land(spark, [("a.json", T0, BAD)]).write.parquet(log)
    for hour in (10, 11):
        assert not hourly_review_job(spark, log, raw, stg, ck, runs, scheduled_time=dt.datetime(2026, 3, 1, hour))
    assert read_raw(spark, raw).count() == 0
    failed = spark.read.parquet(runs).where("state = 'FAILED'").collect()
    assert len(failed) == 2 and all("a.json" in r.error_message for r in failed)


def test_hours_before_a_malformed_one_are_a_run_of_their_own(spark):
    root = work_dir(spark, "good-then-bad")
    log, raw, stg, ck, runs = (f"{root}/{x}" for x in ("log", "raw", "staging", "ck", "runs"))
    land(spark, [("a.json", T0, GOOD), ("b.json", T0 + dt.timedelta(hours=1), BAD)]).write.parquet(log)
    assert not hourly_review_job(spark, log, raw, stg, ck, runs)
    assert read_raw(spark, raw).count() == 1 and read_snapshot(spark, stg).count() == 1
    assert [r.state for r in spark.read.parquet(runs).orderBy("run_id").collect()] == [
        "SUCCEEDED", "SUCCEEDED", "FAILED", "SKIPPED"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_quarantine_report_matches_python_reading(spark, scale):
    import pyarrow.parquet as pq

    from bibliotheca.plans import extract_jobs
    from tests import review_reference as ref
    from tests.helpers import data_dir

    rows = pq.read_table(f"{data_dir(scale)}/review_files.parquet").to_pylist()
    want = sorted((d["file_name"], d["landed_at"]) for d in ref.staged(rows) if ref.documents(d["body"]) is None)
    got = extract_jobs.review_quarantine_report(spark, data_dir(scale)).collect()
    assert sorted((r.file_name, r.landed_at) for r in got) == want and all(r.error for r in got)


def test_stage_folder_stream_and_batch_read(spark, tmp_path):
    from bibliotheca.sources.stage import read_stage_folder, stage_listing

    stage = tmp_path / "stage" / "book_reviews" / "2026" / "03"
    stage.mkdir(parents=True)
    (stage / "reviews_1.json").write_text(GOOD)
    root = work_dir(spark, "folder")
    incremental_ingest(spark, str(tmp_path / "stage"), f"{root}/raw", f"{root}/ck", source_format="stage_folder")
    assert read_raw(spark, f"{root}/raw").count() == 1
    (stage / "reviews_2.json").write_text(GOOD2)
    incremental_ingest(spark, str(tmp_path / "stage"), f"{root}/raw", f"{root}/ck", source_format="stage_folder")
    incremental_ingest(spark, str(tmp_path / "stage"), f"{root}/raw", f"{root}/ck", source_format="stage_folder")
    names = sorted(r._stg_file_name.rsplit("/", 1)[-1] for r in read_raw(spark, f"{root}/raw").collect())
    assert names == ["reviews_1.json", "reviews_2.json"]
    listing = stage_listing(read_stage_folder(spark, str(tmp_path / "stage"))).collect()
    assert sorted((r.name.rsplit("/", 1)[-1], r.size) for r in listing) == [
        ("reviews_1.json", len(GOOD)), ("reviews_2.json", len(GOOD2))]


def test_a_file_written_again_under_its_name_is_loaded_again(spark, tmp_path):
    import os

    file = tmp_path / "stage" / "reviews.json"
    file.parent.mkdir()
    raw = work_dir(spark, "rewritten")
    for time, body, loaded in ((1_000, GOOD, 1), (2_000, GOOD2, 2), (3_000, GOOD2, 2)):
        file.write_text(body)
        os.utime(file, (time, time))
        for _ in range(2):
            incremental_ingest(spark, str(file.parent), raw, "", source_format="stage_folder")
            assert read_raw(spark, raw).count() == loaded
