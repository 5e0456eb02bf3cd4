"""Jobs over an extract folder, one per report or load.

Each function takes a session and the folder holding the extract's tables
(``<table>.parquet``) and returns a DataFrame. Run parameters (the run date,
the settlement date, periods, seeds) are keyword arguments whose defaults are
the extract's own dates: the extract was taken on 2026-12-31 and payment
requests run to 2027-01-09. Jobs that write put their tables in a fresh
folder under the session's shared checkpoint folder and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from bibliotheca.functions.text import fold_case, strip_ws
from bibliotheca.operators import audits, catalog, loans as L, penalties as P, reviews as R, risk, tasks
from bibliotheca.plans import access, loads
from bibliotheca.plans.library_load import load_library
from bibliotheca.plans.warehouse import refresh_warehouse
from bibliotheca.plans.review_ingest import (IngestError, documents_for_reports, quarantine_ingest, raw_ingest,
                                             read_quarantine, read_raw, staging_refresh)
from bibliotheca.session import work_dir
from bibliotheca.sources.extract import LIBRARY_TABLES, read_table
from bibliotheca.sources.extract import table_extract as _table_extract
from bibliotheca.sources.readers import extract_reader
from bibliotheca.sources.replication import replicate_in_ranges
from bibliotheca.sources.replication import replicate_tables as _replicate
from bibliotheca.sources.replication import snapshot_load as _snapshot_load
from bibliotheca.sources.snapshots import read_snapshot, snapshot_exists, write_snapshot
from bibliotheca.sources.stage import stage_listing as _stage_listing

AS_OF = "2026-12-31"
SETTLEMENT_DATE = "2027-01-10"
LOADED_AT = "2027-01-01 00:00:00"
PERIOD = ("2026-01-01", "2026-12-31")
ISSUE_CUTOFF = "2026-10-01"
PHONE_SEED = 2026
REVIEW_TASKS = ("TASK_INGEST_REVIEWS_S00", "TASK_FLATTEN_REVIEWS_S00")


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _tables(spark: SparkSession, d: str, names=LIBRARY_TABLES) -> dict[str, DataFrame]:
    return {n: _t(spark, d, n) for n in names}


# ------------------------------------------------------------------ masking

def masked_users_engineer(spark, d):
    """Users' names, e-mails and phones as the data engineer sees them: in clear, by name."""
    return access.masked_users(_t(spark, d, "users"), "data engineer")


def masked_users_analyst(spark, d):
    """Users' contact data as the data analyst sees it: phone partly hidden, e-mail hidden."""
    return access.masked_users(_t(spark, d, "users"), "data analyst")


def masked_users_manager(spark, d):
    """Users' contact data as the business manager sees it: phone and e-mail fully hidden."""
    return access.masked_users(_t(spark, d, "users"), "business manager")


def masked_users_unnamed_role(spark, d, role: str = "intern"):
    """Users' contact data for a role no policy names: fully hidden."""
    return access.masked_users(_t(spark, d, "users"), role)


def publish_role_views(spark, d):
    """Write each role's granted tables, masked for the role, and return the manifest."""
    return access.publish_role_views(spark, _tables(spark, d), work_dir(spark, "role_views")).drop("rows")


# ------------------------------------------------------------------ task runs

def run_history_latest(spark, d, k: int = 10):
    """The latest task runs of the run log, newest first, ranked."""
    return tasks.run_history_latest(_t(spark, d, "task_runs"), k)


def run_history_by_name(spark, d, names=REVIEW_TASKS, k: int = 20):
    """The latest runs of the named review tasks together, newest first, ranked."""
    return tasks.run_history_by_name(_t(spark, d, "task_runs"), list(names), k)


def task_failure_summary(spark, d):
    """Task runs per task and month by final state, with the month's last error."""
    return tasks.task_failure_summary(_t(spark, d, "task_runs"))


def task_run_durations(spark, d):
    """Seconds from schedule to completion of each task's completed runs."""
    return tasks.task_run_durations(_t(spark, d, "task_runs"))


# ------------------------------------------------------------------ reviews

def _deliveries(spark, d):
    return _t(spark, d, "review_files")


def _docs(spark, d):
    return documents_for_reports(_deliveries(spark, d))


def review_stage_listing(spark, d):
    """Staged review files: latest landing time and size per file name."""
    return _stage_listing(_deliveries(spark, d))


def review_quarantine_report(spark, d, loaded_at: str = LOADED_AT):
    """Malformed staged files set aside by the quarantine load, with the reason."""
    root = work_dir(spark, "review_load")
    quarantine_ingest(_deliveries(spark, d), f"{root}/raw", loaded_at)
    return read_quarantine(spark, f"{root}/raw")


def review_raw_ingest(spark, d, loaded_at: str = LOADED_AT, strict: bool = False):
    """All-or-nothing load: a malformed file leaves the raw table empty, or raises if strict."""
    raw = work_dir(spark, "raw_reviews")
    try:
        raw_ingest(_deliveries(spark, d), raw, loaded_at)
    except IngestError:
        if strict:
            raise
    return read_raw(spark, raw).select("raw_data", "_stg_file_name", "_stg_loaded_at")


def review_ingest_quarantine(spark, d, loaded_at: str = LOADED_AT):
    """Load the well-formed staged review files into a new raw table; malformed ones are set aside."""
    root = work_dir(spark, "review_load")
    quarantine_ingest(_deliveries(spark, d), f"{root}/raw", loaded_at)
    return read_raw(spark, f"{root}/raw").select("raw_data", "_stg_file_name", "_stg_loaded_at")


def variant_project_reviews(spark, d):
    """Typed top-level fields of each staged review document, reviews left nested."""
    return R.variant_project(_docs(spark, d))


def flatten_reviews(spark, d):
    """One row per review of each staged document, tags left nested."""
    return R.flatten_reviews(_docs(spark, d))


def flatten_review_tags(spark, d):
    """One typed row per (document, review, tag) of the staged documents, untagged reviews kept."""
    return R.flatten_review_tags(_docs(spark, d))


def review_staging_refresh(spark, d, loaded_at: str = LOADED_AT, flattened_at: str = LOADED_AT):
    """Quarantine-load the staged files, then rebuild the staging table from all raw documents."""
    root = work_dir(spark, "review_staging")
    quarantine_ingest(_deliveries(spark, d), f"{root}/raw", loaded_at)
    staging_refresh(spark, f"{root}/raw", f"{root}/staging", flattened_at)
    return read_snapshot(spark, f"{root}/staging")


def _raw_and_staging(spark, d):
    root = work_dir(spark, "review_reconcile")
    quarantine_ingest(_deliveries(spark, d), f"{root}/raw", LOADED_AT)
    staging_refresh(spark, f"{root}/raw", f"{root}/staging", LOADED_AT)
    return read_raw(spark, f"{root}/raw"), read_snapshot(spark, f"{root}/staging")


def load_reconciliation_counts(spark, d):
    """Raw documents, distinct reviews and staging rows of a quarantine load and refresh."""
    raw, staging = _raw_and_staging(spark, d)
    return R.load_reconciliation_counts(raw, staging)


def load_reconciliation_untagged_sample(spark, d):
    """Up to five staging rows without a tag, by review id."""
    _, staging = _raw_and_staging(spark, d)
    return R.untagged_sample(staging)


def book_rating_summary(spark, d):
    """Per book: distinct reviews and their rating statistics, each review counted once."""
    return R.book_rating_summary(_docs(spark, d))


def top_rated_books(spark, d, min_reviews: int = 5, k: int = 20):
    """Books ranked by average rating among those with enough rated reviews."""
    return R.top_rated_books(R.book_rating_summary(_docs(spark, d)), _t(spark, d, "books"), min_reviews, k)


def tag_frequency(spark, d):
    """Distinct reviews and books carrying each review tag."""
    return R.tag_frequency(R.flatten_review_tags(_docs(spark, d)))


def repeated_review_deliveries(spark, d):
    """Reviews delivered more than once, and whether their content changed."""
    return R.repeated_review_deliveries(_deliveries(spark, d))


def review_isbn_mismatch(spark, d):
    """Review documents whose ISBN disagrees with the catalog, or whose book is unknown."""
    return R.review_isbn_mismatch(_docs(spark, d), _t(spark, d, "books"))


def batch_arrival_lateness(spark, d):
    """Per export batch: deliveries, documents, landing span and worst lag in days."""
    return R.batch_arrival_lateness(_deliveries(spark, d))


def approx_distinct_reviewers_per_book(spark, d):
    """Estimated distinct reviewer names per book (HyperLogLog++)."""
    return R.approx_distinct_reviewers(_docs(spark, d))


# ------------------------------------------------------------------ catalog

def author_bibliography(spark, d):
    """Per author: books, editions and copies in the catalog, zero when none."""
    t = _tables(spark, d)
    return catalog.author_bibliography(t["authors"], t["book_authors"], t["books"], t["editions"], t["copies"])


def catalog_book_details(spark, d):
    """One denormalised row per book: authors, editions, languages and copies."""
    t = _tables(spark, d)
    return catalog.catalog_book_details(t["books"], t["book_authors"], t["authors"], t["editions"], t["copies"])


def coauthor_components(spark, d):
    """Clusters of authors connected by shared books, labelled by the smallest author id."""
    return catalog.coauthor_components(_t(spark, d, "book_authors"))


# ------------------------------------------------------------------ loans

def user_loan_summary(spark, d):
    """Per borrower: loans, returns, late returns, open loans, first and last loan."""
    return L.user_loan_summary(_t(spark, d, "loans"))


def monthly_loan_activity(spark, d):
    """Per month: loans, late returns, still open, returned on the due date, distinct users and copies."""
    return L.monthly_loan_activity(_t(spark, d, "loans"))


def librarian_workload(spark, d):
    """Per librarian id: loans handled, late returns and distinct borrowers."""
    return L.librarian_workload(_t(spark, d, "loans"), _t(spark, d, "librarians"))


def top_books_by_loans(spark, d, k: int = 20):
    """Books ranked by loans of all copies of all their editions."""
    t = _tables(spark, d)
    return L.top_books_by_loans(t["loans"], t["copies"], t["editions"], t["books"], k)


def overdue_open_loans(spark, d, as_of: str = AS_OF):
    """Loans still out after their due date at the run date, with days overdue."""
    return L.overdue_open_loans(_t(spark, d, "loans"), as_of)


def loans_before_registration(spark, d):
    """Loans dated before the borrower registered."""
    return L.loans_before_registration(_t(spark, d, "loans"), _t(spark, d, "users"))


def copy_status_mismatch(spark, d):
    """Copies whose status disagrees with their open loans."""
    return L.copy_status_mismatch(_t(spark, d, "copies"), _t(spark, d, "loans"))


def overlapping_copy_loans(spark, d):
    """Pairs of loans holding the same copy at the same time."""
    return L.overlapping_copy_loans(_t(spark, d, "loans"))


def loan_renewal_chains(spark, d):
    """Back-to-back loans of one copy by one user, grouped into renewal chains."""
    return L.loan_renewal_chains(_t(spark, d, "loans"))


def copy_utilization(spark, d, period_start: str = PERIOD[0], period_end: str = PERIOD[1]):
    """Per copy: loans and distinct days on loan within the period."""
    return L.copy_utilization(_t(spark, d, "loans"), _t(spark, d, "copies"), period_start, period_end)


def loan_duration_percentiles(spark, d):
    """Per year of lending: returned loans and approximate 50th, 90th and 99th duration percentiles."""
    return L.loan_duration_percentiles(_t(spark, d, "loans"))


def late_return_risk_scores(spark, d, as_of: str = AS_OF):
    """Probability of a late return for recent and open loans, learned from earlier returns."""
    return risk.late_return_risk_scores(_t(spark, d, "loans"), _t(spark, d, "users"), _t(spark, d, "copies"), as_of)


# ------------------------------------------------------------------ penalties

def accrue_penalty_fees(spark, d, payment_date: str = AS_OF):
    """Every penalty priced at the payment date, with the overflow flag."""
    return P.accrue_penalty_fees(_t(spark, d, "penalties"), payment_date)


def _snapshot_of(spark, d, name: str, target: str | None) -> str:
    """The snapshot that a job changes: ``target``, or a new folder. One that is missing starts as the extract's table."""
    target = target or work_dir(spark, name)
    if not snapshot_exists(spark, target):
        write_snapshot(_t(spark, d, name), target, count_rows=False)
    return target


def issue_late_penalties(spark, d, as_of: str = AS_OF, target: str | None = None):
    """Issue missing late-return penalties into the penalties snapshot; returns the new ones."""
    table = _snapshot_of(spark, d, "penalties", target)
    return loads.issue_penalties_job(_t(spark, d, "loans"), table, as_of)


def _settle(spark, d, as_of, target):
    return loads.settle_job(_snapshot_of(spark, d, "penalties", target), _t(spark, d, "penalty_payments"),
                            work_dir(spark, "outcomes"), as_of)


def settle_penalty_outcomes(spark, d, as_of: str = SETTLEMENT_DATE, target: str | None = None):
    """Outcome of each payment request of the settlement batch."""
    return _settle(spark, d, as_of, target)[0]


def settle_penalties_snapshot(spark, d, as_of: str = SETTLEMENT_DATE, target: str | None = None):
    """The penalties table after the settlement batch."""
    return _settle(spark, d, as_of, target)[1]


def penalty_month_close(spark, d, as_of: str = SETTLEMENT_DATE, target: str | None = None):
    """Issue the penalties due and settle all payment requests in one run; a statement of account per borrower."""
    return loads.close_penalty_period(_t(spark, d, "loans"), _snapshot_of(spark, d, "penalties", target),
                                      _t(spark, d, "penalty_payments"), work_dir(spark, "outcomes"), as_of)


def settled_fee_revenue(spark, d, as_of: str = SETTLEMENT_DATE, target: str | None = None):
    """Fee income per payment month and reason, after the settlement batch."""
    return P.settled_fee_revenue(_settle(spark, d, as_of, target)[1])


def penalty_total_recheck(spark, d):
    """Paid penalties whose recorded total differs from the fee rule."""
    return P.penalty_total_recheck(_t(spark, d, "penalties"))


def outstanding_fees_by_user(spark, d, as_of: str = AS_OF):
    """Per user: unpaid penalties and the amount due at the run date."""
    return P.outstanding_fees_by_user(_t(spark, d, "penalties"), _t(spark, d, "loans"), as_of)


def penalty_aging(spark, d, as_of: str = AS_OF):
    """Unpaid penalties by age bucket: counts, base amounts and accrued amounts."""
    return P.penalty_aging(_t(spark, d, "penalties"), as_of)


def fee_overflow_report(spark, d, as_of: str = AS_OF):
    """Unpaid penalties whose fee at the run date no longer fits DECIMAL(8,2)."""
    return P.fee_overflow_report(_t(spark, d, "penalties"), as_of)


def overdue_replacement_exposure(spark, d, as_of: str = AS_OF):
    """Per user with overdue open loans: count and replacement cost of the copies held."""
    t = _tables(spark, d, ("loans", "copies", "editions"))
    return P.overdue_replacement_exposure(t["loans"], t["copies"], t["editions"], as_of)


def penalty_issue_backlog(spark, d):
    """Per return month: late returns and those still without a late-return penalty."""
    return P.penalty_issue_backlog(_t(spark, d, "loans"), _t(spark, d, "penalties"))


def unpenalized_late_returns(spark, d, cutoff: str = ISSUE_CUTOFF):
    """Late returns before the cutoff that carry no penalty of any reason."""
    return P.unpenalized_late_returns(_t(spark, d, "loans"), _t(spark, d, "penalties"), cutoff)


# ------------------------------------------------------------------ audits

def not_null_audit(spark, d):
    """Rows whose required column is NULL."""
    return audits.not_null_audit(_tables(spark, d))


def unique_key_audit(spark, d):
    """Values repeated in a primary key or unique column."""
    return audits.unique_key_audit(_tables(spark, d))


def foreign_key_audit(spark, d):
    """Child values that reference a missing parent id."""
    return audits.foreign_key_audit(_tables(spark, d))


def domain_audit(spark, d):
    """Status values outside their allowed lists."""
    return audits.domain_audit(_tables(spark, d, ("copies", "users", "librarians")))


def row_check_audit(spark, d):
    """Loans due before they start, paid penalties without payment date or total."""
    return audits.row_check_audit(_tables(spark, d, ("loans", "penalties")))


def width_audit(spark, d):
    """Text longer than its declared width and amounts too large for DECIMAL(8,2)."""
    return audits.width_audit(_tables(spark, d, ("authors", "books", "editions", "copies", "users",
                                                 "librarians", "penalties")))


def constraint_audit_all(spark, d):
    """Every declared rule of every table in one job; writes the violations table."""
    violations, _ok = loads.audit_job(_tables(spark, d), work_dir(spark, "violations"))
    return violations


def constrained_load(spark, d, target: str | None = None):
    """Load a fresh library with the rows that keep every rule together; returns the refused rows with their reasons."""
    return load_library(_tables(spark, d), target or work_dir(spark, "library"))


def email_case_duplicates(spark, d):
    """User e-mails that repeat once case and surrounding white space are ignored."""
    users = _t(spark, d, "users")
    key = fold_case(strip_ws("email"))
    return (users.where(F.col("email").isNotNull())
            .groupBy(key.alias("email_key"))
            .agg(F.count("*").alias("users"), F.array_sort(F.collect_list("id")).alias("user_ids"))
            .where(F.col("users") >= 2))


def widen_phone_column(spark, d, limit: int = 18, target: str | None = None):
    """Widen the users.phone limit in the table's contract; phones that still break it."""
    return loads.widen_column(spark, "users", _snapshot_of(spark, d, "users", target), "phone", limit)


def backfill_user_phones(spark, d, seed: int = PHONE_SEED, target: str | None = None):
    """Fill missing user phones with repeatable made-up mobile numbers; writes the users snapshot."""
    table = _snapshot_of(spark, d, "users", target)
    return loads.backfill_phones_job(spark, table, seed).select("id", "phone")


# ------------------------------------------------------------------ replication

def table_extract(spark, d, table: str = "loans"):
    """One source table whole, with upper-cased column names."""
    return _table_extract(spark, d, table)


def snapshot_load(spark, d, table: str = "loans"):
    """Replace a raw snapshot with a table's extract; returns the rows written."""
    rows = _snapshot_load(_table_extract(spark, d, table), work_dir(spark, f"raw_{table}"))
    return spark.createDataFrame([(rows,)], "rows bigint")


def replicate_tables(spark, d, target: str | None = None):
    """Copy the operational tables to the raw layer in order; report each table's outcome."""
    report, _ok = _replicate(spark, d, target or work_dir(spark, "raw_layer"))
    return report


def database_replication(spark, d, range_rows: int = 100_000, target: str | None = None):
    """Copy the operational tables to the raw layer in parallel reads of similar size; report each read."""
    return replicate_in_ranges(spark, extract_reader(spark, d), target or work_dir(spark, "raw_layer"), range_rows)


def warehouse_refresh(spark, d, keep: int = 3, target: str | None = None):
    """Refresh the raw layer and what each role may read of it; list snapshots that no longer count."""
    layer = target or work_dir(spark, "raw_layer")
    return refresh_warehouse(spark, _tables(spark, d, (*LIBRARY_TABLES, "penalty_payments")), layer, f"{layer}_views", keep)
