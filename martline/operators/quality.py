"""Data-quality checks that return the offending rows instead of raising.

Parquet tables enforce no keys, widths or foreign keys, so each declared
constraint becomes a job: duplicates of a key, children without a parent,
nulls in required columns, and values too wide for their column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.schemas import TableSpec


def duplicate_keys(df: DataFrame, key: Sequence[str], id_col: str, table_name: str) -> DataFrame:
    """Key values held by two or more rows: the key text, the copies and the smallest id.

    Null parts compare equal and are written as empty text in ``key_value``.
    """
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key])
    return (df.groupBy(*[F.col(c) for c in key])
            .agg(F.count(F.lit(1)).alias("copies"), F.min(id_col).alias("first_id"),
                 F.first(text).alias("key_value"))
            .filter(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), "key_value",
                    F.col("copies").cast("long"), F.col("first_id").cast("long")))


def orphans(child: DataFrame, fk_col: str, parent: DataFrame, parent_col: str,
            child_key: str, label: str) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key; a null passes."""
    parents = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    bad = (child.filter(F.col(fk_col).isNotNull())
           .join(parents, F.col(fk_col) == F.col("_parent_key"), "left_anti"))
    return bad.select(F.lit(label).alias("fk_column"),
                      F.col(child_key).cast("string").alias("child_key"),
                      F.col(fk_col).cast("string").alias("fk_value"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with its count of nulls, computed in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) AS (column_name, null_cells)")


def too_wide(df: DataFrame, id_col: str, widths: dict[str, int]) -> DataFrame:
    """(id, column, value, length) for each non-null text value longer than its width."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.length(c).cast("int").alias("length"), F.lit(w).alias("width"))
        for c, w in widths.items()])
    return (df.select(id_col, F.explode(entries).alias("e"))
            .filter(F.col("e.value").isNotNull() & (F.col("e.length") > F.col("e.width")))
            .select(id_col, "e.column_name", "e.value", "e.length"))


def violation_reason(df: DataFrame, spec: TableSpec) -> Column:
    """Why a row breaks its table spec: NOT NULL columns that are null and values too
    wide, joined with ', '; empty text when the row is fine."""
    checks = []
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        if not c.nullable:
            checks.append(F.when(F.col(c.name).isNull(), F.lit(f"{c.name} is null")))
        if c.width is not None:
            checks.append(F.when(F.length(c.name) > c.width,
                                 F.lit(f"{c.name} longer than {c.width}")))
    return F.concat_ws(", ", *checks)


def with_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns of ``df``; those it lacks hold their declared default.

    A null that is there stays null. A lacking column without a default is null, or an
    error if it may not be.
    """
    lacking = [c for c in spec.columns if c.name not in df.columns]
    if lost := [c.name for c in lacking if c.default is None and not c.nullable]:
        raise ValueError(f"{spec.name}: no value and no default for {', '.join(lost)}")
    return df.withColumns({c.name: F.lit(c.default).cast(c.dtype) for c in lacking}).select(*spec.names)


def append_violations(new: dict[str, DataFrame], stored: dict[str, DataFrame],
                      specs: Sequence[TableSpec]) -> DataFrame:
    """(table_name, problem, rows) of new rows that would break a declared constraint once
    they stand beside the stored ones. Plans as one job; no rows if all is well."""
    parts = []

    def add(spec: TableSpec, problem: str | Column, bad: DataFrame) -> None:
        parts.append(bad.select(F.lit(spec.name).alias("table_name"), (F.lit(problem) if isinstance(problem, str) else problem)
                                .alias("problem")).groupBy("table_name", "problem").agg(F.count(F.lit(1)).alias("rows")))

    for spec in specs:
        rows, key = new[spec.name], list(spec.key)
        reason = violation_reason(rows, spec)
        add(spec, reason, rows.filter(reason != ""))
        add(spec, f"{', '.join(key)} repeated", rows.groupBy(*key).count().filter("count > 1"))
        add(spec, f"{', '.join(key)} stored already", rows.join(stored[spec.name].select(*key), key, "left_semi"))
        for ref in spec.foreign_keys:
            parents = reduce(DataFrame.unionByName, [tables[ref.parent].select(F.col(ref.parent_column).alias("_parent"))
                                                     for tables in (stored, new)])
            used = rows.select(F.col(ref.column).alias("_parent")).dropna()
            add(spec, f"{ref.column} has no parent", used.join(parents, "_parent", "left_anti"))
    return reduce(DataFrame.unionByName, parts)


def constraint_counts(tables: dict[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """Rows checked and rows in breach for every constraint the specs declare.

    Keys and references are counted per value before they are compared, so a value that
    many rows share costs one row.
    """
    parts = []

    def add(spec: TableSpec, kind: str, columns: Sequence[str], counts: DataFrame) -> None:
        parts.append(counts.select(
            F.lit(spec.name).alias("table_name"), F.lit(kind).alias("kind"), F.lit(", ".join(columns)).alias("column_names"),
            F.coalesce("rows", F.lit(0)).alias("rows_checked"), F.coalesce("bad", F.lit(0)).alias("violations")))

    for spec in specs:
        table = tables[spec.name]
        for kind, key in [("primary key", spec.key), *[("unique", u) for u in spec.unique]]:
            values = table.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
            add(spec, kind, key, values.agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("bad")))
        for ref in spec.foreign_keys:
            parents = tables[ref.parent].select(F.col(ref.parent_column).alias("_parent")).distinct()
            values = (table.groupBy(F.col(ref.column).alias("_fk")).agg(F.count(F.lit(1)).alias("n"))
                      .join(parents, F.col("_fk") == F.col("_parent"), "left"))
            lost = F.col("_fk").isNotNull() & F.col("_parent").isNull()
            add(spec, "foreign key", [ref.column], values.agg(F.sum("n").alias("rows"), F.sum(F.when(lost, F.col("n"))).alias("bad")))
        tests = [("not null", c.name, F.col(c.name).isNull()) for c in spec.columns if not c.nullable]
        tests += [("width", c.name, F.length(c.name) > c.width) for c in spec.columns if c.width is not None]
        counts = table.agg(F.count(F.lit(1)).alias("rows_checked"), *[F.count_if(t).alias(f"_{i}") for i, (_, _, t) in enumerate(tests)])
        each = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("column_names"), F.col(f"_{i}").alias("violations"))
                         for i, (kind, name, _) in enumerate(tests)])
        parts.append(counts.select(F.lit(spec.name).alias("table_name"), "rows_checked", F.explode(each).alias("e"))
                     .select("table_name", "e.kind", "e.column_names", "rows_checked", "e.violations"))
    return reduce(DataFrame.unionByName, parts)
