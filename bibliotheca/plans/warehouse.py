"""Refreshing the lasting raw layer and what each role may read of it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from bibliotheca.plans.access import publish_role_views
from bibliotheca.sources import fs
from bibliotheca.sources.extract import upper_case_columns
from bibliotheca.sources.replication import drift_gated_load
from bibliotheca.sources.snapshots import outdated_versions, read_snapshot, write_snapshot

#: Where a raw layer lists the folders that no longer count.
OUTDATED = "_outdated"


def refresh_warehouse(spark: SparkSession, sources: Mapping[str, DataFrame], layer: str, views: str, keep: int = 3) -> DataFrame:
    """Load every source into the raw layer in order, then publish the role views anew from it.

    A drifted table raises :class:`~bibliotheca.sources.replication.DriftError`:
    tables before it are loaded, and the published views stay as they were.
    The data engineer reads every table of the layer, also those that other
    jobs have put there.

    Of each table the newest ``keep`` versions count. Folders of older ones
    are listed in the layer's ``_outdated`` table (``table, folder``). This job
    made them in earlier runs and leaves their removal to the storage's
    owner, who knows whether anyone still reads them.
    """
    root = layer.rstrip("/")
    for table, rows in sources.items():
        drift_gated_load(upper_case_columns(rows), table, f"{root}/{table}")
    old = [(table, folder) for table in sources for folder in outdated_versions(spark, f"{root}/{table}", keep)]
    write_snapshot(spark.createDataFrame(old, "table string, folder string"), f"{root}/{OUTDATED}", count_rows=False)
    present = [*sources, *(t for t in fs.list_dirs(spark, root) if t not in sources and not t.startswith("_"))]
    return publish_role_views(spark, {t: read_snapshot(spark, f"{root}/{t}") for t in present}, views)
