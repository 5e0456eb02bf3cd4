"""Set-wide audits of the declared rules (:mod:`bibliotheca.contracts`).

Every audit reports all violations instead of stopping at the first. Per-row
rules (NOT NULL, allowed values, row checks, widths and amounts) of a table
are evaluated in a single scan: each row yields an array of the rules it
breaks, which is exploded and counted. Key rules aggregate first and join
second, so each shuffle carries one row per distinct key rather than one per
child row. ``contracts`` are the declared rules unless a table's stored ones
(:func:`bibliotheca.sources.snapshots.read_contract`) are given.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from bibliotheca.contracts import CONTRACTS, TableContract
from bibliotheca.operators.dealing import dealt_by

_VIOLATION = "struct<kind:string,rule:string,column:string>"


def _row_rules(c: TableContract, df: DataFrame, kinds: set[str]) -> list[Column]:
    present = set(df.columns)
    rules: list[Column] = []

    def add(cond: Column, kind: str, rule: str, column: str | None):
        rules.append(F.when(cond, F.struct(F.lit(kind).alias("kind"), F.lit(rule).alias("rule"),
                                           F.lit(column).cast("string").alias("column"))))

    if "not_null" in kinds:
        for col in c.not_null:
            if col in present:
                add(F.col(col).isNull(), "not_null", f"not_null:{col}", col)
    if "domain" in kinds:
        for col, values in c.domains:
            if col in present:
                add(F.col(col).isNotNull() & ~F.col(col).isin(*values), "domain", f"domain:{col}", col)
    if "check" in kinds:
        for name, predicate in c.checks:
            add(~F.expr(predicate), "check", f"check:{name}", None)
    if "width" in kinds:
        for col, limit in c.widths:
            if col in present:
                add(F.length(col) > limit, "width", f"width:{col}", col)
        for col, p, s in c.amounts:
            if col in present:
                bound = F.lit("9" * (p - s) + "." + "9" * s).cast(f"decimal({p},{s})")
                add(F.abs(F.col(col)) > bound, "width", f"width:{col}", col)
    return rules


def broken_row_rules(contract: TableContract, df: DataFrame) -> Column:
    """Names of the NOT NULL, value, check, width and amount rules that a row of ``df`` breaks."""
    rules = _row_rules(contract, df, {"not_null", "domain", "check", "width"})
    return F.array_compact(F.array(*[r["rule"] for r in rules])) if rules else F.array().cast("array<string>")


def row_violations(table: str, df: DataFrame, kinds: set[str],
                   contract: TableContract | None = None) -> DataFrame:
    """Rows breaking per-row rules: ``table, kind, rule, column, id`` (one per row and rule)."""
    c = contract or CONTRACTS[table]
    rules = _row_rules(c, df, kinds)
    idc = F.col("id").cast("bigint") if "id" in df.columns else F.lit(None).cast("bigint")
    if not rules:
        return df.sparkSession.createDataFrame(
            [], f"table string, kind string, rule string, column string, id bigint")
    # Exploding every rule slot and dropping the empty ones afterwards stays in
    # generated code; a lambda filter over the array would be interpreted.
    return (df.select(idc.alias("id"), F.explode(F.array(*rules)).alias("v"))
            .where(F.col("v").isNotNull())
            .select(F.lit(table).alias("table"), "v.kind", "v.rule", "v.column", "id"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def not_null_audit(tables: Mapping[str, DataFrame], contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    return _union([row_violations(t, df, {"not_null"}, contracts[t]) for t, df in tables.items()]) \
        .select("table", "column", "id").distinct()


def domain_audit(tables: Mapping[str, DataFrame], contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    frames = []
    for t, df in tables.items():
        for col, values in contracts[t].domains:
            frames.append(df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
                          .select(F.lit(t).alias("table"), F.col("id").cast("bigint").alias("id"),
                                  F.col(col).alias("value")))
    return _union(frames).distinct()


def row_check_audit(tables: Mapping[str, DataFrame], contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    return (_union([row_violations(t, df, {"check"}, contracts[t]) for t, df in tables.items()])
            .select("table", F.regexp_replace("rule", "^check:", "").alias("rule"), "id").distinct())


def width_audit(tables: Mapping[str, DataFrame], contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    return _union([row_violations(t, df, {"width"}, contracts[t]) for t, df in tables.items()]) \
        .select("table", "column", "id").distinct()


def _key_text(cols: tuple[str, ...]) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def _all_present(cols: tuple[str, ...]) -> Column:
    out = F.lit(True)
    for col in cols:
        out = out & F.col(col).isNotNull()
    return out


def key_repeats(table: str, df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Values of one key held by more than one row (NULL keys never count)."""
    return unique_key_audit({table: df}, keys={table: [cols]})


def unique_key_audit(tables: Mapping[str, DataFrame],
                     keys: Mapping[str, list[tuple[str, ...]]] | None = None) -> DataFrame:
    """Values repeated in a primary key or unique column: ``table, key_columns, value, rows``.

    Every key of every table becomes ``(table, key_columns, value)`` rows in
    one union, so the whole audit costs one shuffle however many keys there
    are. They are dealt out by value before they are counted: nearly all
    differ, so tasks that read the files would only fill their memory.
    """
    frames, names, n_values = [], [], 0
    for t, df in tables.items():
        ks = keys[t] if keys else [CONTRACTS[t].primary_key] + [(c,) for c in CONTRACTS[t].unique]
        values = [F.when(_all_present(k), F.struct(F.lit(len(names) + i).alias("key"), _key_text(k).alias("value"))) for i, k in enumerate(ks)]
        names += [(t, ",".join(k)) for k in ks]
        n_values += len(ks) * df.count()
        frames.append(df.select(F.explode(F.array(*values)).alias("k")).where(F.col("k").isNotNull()).select("k.key", "k.value"))
    return (dealt_by(_union(frames), "key", "value", n_rows=n_values).groupBy("key", "value").agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
            .select(*_named("key", names, "table", "key_columns"), "value", "rows"))


def _named(number: str, names: list[tuple[str, ...]], *columns: str) -> list[Column]:
    """The names that a number stands for. Rows are counted by numbers, which take less memory than names."""
    return [F.element_at(F.array(*[F.lit(x[i]) for x in names]), F.col(number) + 1).alias(c) for i, c in enumerate(columns)]


def missing_parents(child_table: str, child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Non-NULL child values without a parent id, with the number of child rows carrying each."""
    return _missing([(child_table, child, column, "parent", parent)])


def _missing(refs: list[tuple[str, DataFrame, str, str, DataFrame]]) -> DataFrame:
    """References ``(child table, child, column, parent name, parent)`` checked together.

    Child values are counted per reference and value in one aggregation;
    parents contribute their ids with their number; one anti-join on
    (parent, id) finds the values with no parent. A value carried by many
    child rows costs nothing extra in the join, and a child table is read once
    for all its references.
    """
    references, parents, names = {}, {}, []
    for child_table, child, column, parent_name, parent in refs:
        number = parents.setdefault(parent_name, (len(parents), parent))[0]
        references.setdefault(child_table, (child, []))[1].append(F.struct(
            F.lit(len(names)).alias("reference"), F.lit(number).alias("parent"), F.col(column).cast("bigint").alias("id")))
        names.append((child_table, column))
    children = [child.select(F.inline(F.array(*columns))).where("id is not null") for child, columns in references.values()]
    counted = _union(children).groupBy("reference", "parent", "id").agg(F.count("*").alias("rows"))
    known = _union([parent.select(F.lit(number).alias("parent"), F.col("id").cast("bigint").alias("id")) for number, parent in parents.values()])
    return (counted.join(dealt_by(known, "parent", "id"), ["parent", "id"], "left_anti")
            .select(*_named("reference", names, "child_table", "child_column"), F.col("id").alias("missing_id"), "rows"))


def foreign_key_audit(tables: Mapping[str, DataFrame], contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    refs = [(t, df, col, parent, tables[parent])
            for t, df in tables.items() for col, parent in contracts[t].foreign_keys]
    return _missing(refs)


def constraint_audit_all(tables: Mapping[str, DataFrame], contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    """Every rule of every table: ``table, rule, key, rows``; no violations gives no rows."""
    per_row = (_union([row_violations(t, df, {"not_null", "domain", "check", "width"}, contracts[t])
                       for t, df in tables.items()])
               .groupBy("table", "rule", F.col("id").cast("string").alias("key"))
               .agg(F.count("*").alias("rows")))
    keys = {t: [contracts[t].primary_key] + [(c,) for c in contracts[t].unique] for t in tables}
    uniq = unique_key_audit(tables, keys).select(
        "table", F.concat(F.lit("unique:"), "key_columns").alias("rule"), F.col("value").alias("key"), "rows")
    fks = foreign_key_audit(tables, contracts).select(
        F.col("child_table").alias("table"), F.concat(F.lit("foreign_key:"), "child_column").alias("rule"),
        F.col("missing_id").cast("string").alias("key"), "rows")
    return per_row.unionByName(uniq).unionByName(fks)


def too_long(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Rows whose text is longer than ``limit`` characters: ``id``, the text as it is and its ``length``. NULL passes."""
    return df.where(F.char_length(column) > limit).select("id", column, F.char_length(column).alias("length")).distinct()
