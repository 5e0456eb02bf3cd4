"""The command line lists every job and runs one."""

from bibliotheca.__main__ import job_names, main
from tests.helpers import data_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert {"flatten_review_tags", "user_loan_summary", "settle_penalty_outcomes"} <= set(job_names())
    assert all(line.split(None, 1)[1].strip() for line in out.strip().splitlines())


def test_run_writes_parquet(spark, tmp_path):
    out = tmp_path / "aging"
    assert main(["run", "penalty_aging", data_dir("sf0.001"), "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() >= 1


def test_a_failed_run_has_an_exit_code(spark, tmp_path):
    extract = data_dir("sf0.001")
    assert main(["run", "constraint_audit_all", extract, "--out", str(tmp_path / "audit")]) == 1
    assert main(["run", "review_raw_ingest", extract]) == 1


def test_replication_refreshes_its_target_and_stops_at_drift(spark, tmp_path):
    from bibliotheca.sources.snapshots import read_snapshot, write_snapshot

    command = ["run", "replicate_tables", data_dir("sf0.001"), "--target", str(tmp_path / "raw")]
    assert main(command) == 0
    librarians = str(tmp_path / "raw" / "librarians")
    rows = read_snapshot(spark, librarians)
    n = rows.count()
    assert main(command) == 0 and read_snapshot(spark, librarians).count() == n
    write_snapshot(rows.drop("EMAIL"), librarians)
    assert main(command) == 1
