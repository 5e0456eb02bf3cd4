"""Role views: each role reads only its granted tables, masked for that role.

Plain Spark has no GRANT, so access is enforced where the data is published:
a role's tables are written, already masked, under the role's own folder, and
asking for any other (role, table) pair is refused. Storage permissions on
the raw and role folders complete the picture; anyone who can read the raw
files bypasses masking.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from bibliotheca.functions.masking import (BUSINESS_MANAGER, DATA_ANALYST, DATA_ENGINEER, POLICIES,
                                           email_policy, masked_columns, normalise_role, phone_policy)
from bibliotheca.sources.snapshots import write_snapshot

RAW_TABLES = ("authors", "books", "book_authors", "editions", "copies", "users", "librarians", "loans",
              "penalties")

#: Tables each role may read; see :func:`granted` for the data engineer's.
GRANTS: dict[str, tuple[str, ...]] = {
    DATA_ENGINEER: RAW_TABLES,
    DATA_ANALYST: ("users", "loans", "copies", "editions", "books", "authors"),
    BUSINESS_MANAGER: ("users",),
}


def granted(role: str, tables: Iterable[str]) -> tuple[str, ...]:
    """Which of the tables present a role may read. The data engineer reads every one, later additions included."""
    r = normalise_role(role)
    return tuple(tables) if r == DATA_ENGINEER else tuple(t for t in GRANTS.get(r, ()) if t in set(tables))


class AccessDenied(PermissionError):
    pass


def apply_policies(df: DataFrame, table: str, role: str) -> DataFrame:
    """The table with every policy column replaced by what ``role`` may see.

    Policies go into the very projection over the source, so any later
    filter or join sees only masked values.
    """
    policies = POLICIES.get(table, {})
    cols = [policies[c.lower()](F.col(c), role).alias(c) if c.lower() in policies else F.col(c) for c in df.columns]
    return df.select(*cols)


def role_view(tables: Mapping[str, DataFrame], role: str, table: str) -> DataFrame:
    """What ``role`` sees of ``table``; refused when the role holds no grant on it."""
    r = normalise_role(role)
    if table not in granted(r, tables):
        raise AccessDenied(f"role {role!r} may not read {table!r}")
    return apply_policies(tables[table], table, r)


def masked_users(users: DataFrame, role: str) -> DataFrame:
    """Users' names and contact data as ``role`` sees them, ordered by name.

    Only the active role decides the mask; a role the policies do not name
    gets the full mask.
    """
    return (users.select("name", email_policy(F.col("email"), role).alias("email"),
                         phone_policy(F.col("phone"), role).alias("phone"))
            .orderBy("name"))


MANIFEST_SCHEMA = "role string, table string, rows bigint, masked_columns array<string>"


def publish_role_views(spark: SparkSession, tables: Mapping[str, DataFrame], target_root: str,
                       roles: Iterable[str] = tuple(GRANTS)) -> DataFrame:
    """Write one masked copy per granted (role, table) and a manifest of them.

    Returns the manifest: ``role, table, rows, masked_columns`` (sorted; empty when clear).
    """
    manifest = []
    for role in roles:
        for table in granted(role, tables):
            rows = write_snapshot(role_view(tables, role, table), f"{target_root.rstrip('/')}/{role}/{table}")
            manifest.append((role, table, rows, masked_columns(table, role)))
    df = spark.createDataFrame(manifest, MANIFEST_SCHEMA)
    write_snapshot(df, f"{target_root.rstrip('/')}/manifest", count_rows=False)
    return df
