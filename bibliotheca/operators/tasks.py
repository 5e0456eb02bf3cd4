"""Reports over the task run log (one row per run of a scheduled task).

A run can be logged twice; exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

RUN_COLUMNS = ("run_id", "name", "state", "scheduled_time", "completed_time", "error_message")
FINAL_STATES = ("SUCCEEDED", "FAILED", "SKIPPED", "CANCELLED")


def unique_runs(log: DataFrame) -> DataFrame:
    return log.select(*RUN_COLUMNS).distinct()


def _latest(log: DataFrame, k: int) -> DataFrame:
    order = [F.desc("scheduled_time"), F.asc("name"), F.desc("run_id")]
    top = unique_runs(log).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "name", "state", "scheduled_time", "completed_time", "error_message")


def run_history_latest(log: DataFrame, k: int = 10) -> DataFrame:
    """The latest ``k`` runs, newest first, ranked 1..k (a top-k sort, no full sort)."""
    return _latest(log, k)


def run_history_by_name(log: DataFrame, names: list[str], k: int = 20) -> DataFrame:
    """The latest ``k`` runs over all the named tasks together (names are exact)."""
    return _latest(log.where(F.col("name").isin(list(names))), k)


def task_failure_summary(log: DataFrame) -> DataFrame:
    runs = unique_runs(log).withColumn("month", F.trunc(F.col("scheduled_time").cast("date"), "month"))
    failed_order = F.when(F.col("state") == "FAILED", F.struct("scheduled_time", "run_id"))
    return (runs.groupBy("name", "month")
            .agg(F.count("*").alias("runs"),
                 F.count_if(F.col("state") == "SUCCEEDED").alias("succeeded"),
                 F.count_if(F.col("state") == "FAILED").alias("failed"),
                 F.count_if(F.col("state") == "SKIPPED").alias("skipped"),
                 F.count_if(F.col("state") == "CANCELLED").alias("cancelled"),
                 F.count_if(~F.col("state").isin(*FINAL_STATES)).alias("other"),
                 F.max_by("error_message", failed_order).alias("last_error")))


def task_run_durations(log: DataFrame) -> DataFrame:
    secs = F.expr("timestampdiff(SECOND, scheduled_time, completed_time)")
    return (unique_runs(log).where(F.col("completed_time").isNotNull())
            .select("name", secs.alias("s"))
            .groupBy("name")
            .agg(F.count("*").alias("completed_runs"),
                 F.min("s").alias("min_seconds"),
                 F.max("s").alias("max_seconds"),
                 F.avg(F.col("s").cast("double")).alias("avg_seconds")))
