"""The order-entry database as a store of its own: creating it, and adding an export to it.

Both write into a run's own folders first, check what they wrote, and then commit all tables
at once, so a reader sees either none or all of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.operators.keys import key_map
from martline.operators.quality import append_violations, violation_reason, with_defaults
from martline.plans.clean import clean_rows, numbered_lines, read_export, rejected_rows
from martline.plans.normalized import LOOKUP_TABLES, NORMALIZED_BUILD_SQL, build_normalized
from martline.plans.pipelines import ValidationError
from martline.schemas import NORMALIZED, TableSpec
from martline.session import shared_dir, staged
from martline.sources.claims import claim, exists
from martline.sources.store import TableStore, new_run_id
from martline.sources.tables import source_tables

PLACE = ["city", "state", "country", "market"]


class DatabaseExists(RuntimeError):
    """There is a database in the folder already."""


def _require_valid(new: dict[str, DataFrame], stored: dict[str, DataFrame]) -> None:
    if broken := append_violations(new, stored, NORMALIZED).collect():  # a row for each kind of problem
        raise ValidationError("; ".join(f"{b['table_name']}: {b['problem']} ({b['rows']} rows)" for b in broken))


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("table_name")).groupBy("table_name").count()
                                          for name, df in tables.items()])


def declarations(spark: SparkSession, specs: tuple[TableSpec, ...]) -> DataFrame:
    """What each column is declared as, one row a column, to be stored beside the tables."""
    rows = [(spec.name, place, c.name, c.dtype.simpleString(), not c.nullable, c.width, None if c.default is None else str(c.default),
             c.name in spec.key, next((f"{k.parent}.{k.parent_column}" for k in spec.foreign_keys if k.column == c.name), None))
            for spec in specs for place, c in enumerate(spec.columns, 1)]
    return spark.createDataFrame(rows, "table_name string, place int, column_name string, type string, required boolean, "
                                       "width int, default_value string, in_key boolean, refers_to string")


def create_database(source: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Create the eight order-entry tables in a new store and fill them, parents before children.

    A row is written if no required column is null, its texts fit, and every row it refers to
    is written; all others go to the table ``rejected_rows`` with their reasons. The declared
    keys, required columns, widths and defaults are stored as the table ``declarations``.
    Raises ``DatabaseExists`` and changes nothing if the store has a database. Of two runs
    that start together only one commits. Returns rows written and rejected per table.
    """
    spark, made = store.spark, f"{store.root}/_created"
    if exists(spark, made) or store.commits():
        raise DatabaseExists(store.root)
    run_id, written, rejected, counts = new_run_id(), {}, [], []
    for spec in NORMALIZED:
        rows = with_defaults(source[spec.name], spec)
        reasons = [F.nullif(violation_reason(rows, spec), F.lit(""))]
        for ref in spec.foreign_keys:
            known = f"_{ref.column}_known"
            parents = written[ref.parent].select(F.col(ref.parent_column).alias(ref.column), F.lit(True).alias(known))
            rows = rows.join(parents, ref.column, "left")
            reasons.append(F.when(F.col(ref.column).isNotNull() & F.col(known).isNull(), F.lit(f"{ref.column} not written")))
        flagged = staged(rows.select(*spec.names, F.concat_ws(", ", *reasons).alias("_reason")), f"new-{spec.name}")
        store.write(spec.name, flagged.filter("_reason = ''").select(*spec.names), run_id)
        written[spec.name] = spark.read.parquet(store.table_dir(spec.name, run_id))
        rejected.append(flagged.filter("_reason != ''").select(
            F.lit(spec.name).alias("table_name"), F.col("_reason").alias("reason"), F.to_json(F.struct(*spec.names)).alias("row")))
        counts.append(flagged.groupBy(F.lit(spec.name).alias("table_name")).agg(
            F.count_if(F.col("_reason") == "").alias("rows_written"), F.count_if(F.col("_reason") != "").alias("rows_rejected")))
    _require_valid(written, {name: df.limit(0) for name, df in written.items()})
    store.write("rejected_rows", reduce(DataFrame.unionByName, rejected), run_id)
    store.write("declarations", declarations(spark, NORMALIZED), run_id)
    if not claim(spark, made):
        raise DatabaseExists(store.root)
    store.commit(run_id, [*written, "rejected_rows", "declarations"])
    names = spark.createDataFrame([(spec.name,) for spec in NORMALIZED], "table_name string")
    return names.join(reduce(DataFrame.unionByName, counts), "table_name", "left").fillna(0)


def pointed_anew(rows: DataFrame, id_col: str, batch: DataFrame, target: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` whose ``id_col`` names a row of ``batch``, naming the row of ``target`` that is
    equal in ``by`` instead; of several the one with the highest id. Null stays null."""
    to = key_map(target, by, id_col).withColumnRenamed(id_col, "_to")
    moved = batch.select(id_col, *by).join(to, by).select(id_col, "_to")
    return rows.join(moved, id_col, "left").withColumn(id_col, F.col("_to")).select(*rows.columns)


def rows_to_append(batch: dict[str, DataFrame], stored: dict[str, DataFrame], keep) -> dict[str, DataFrame]:
    """The rows of a batch of the eight tables that stored ones lack, under the stored tables' ids.

    Customers, products and orders are new by their key, the four lookup tables by their
    values, and order lines if their order is. The batch numbers its rows from 1, so its ids
    added to the highest stored one are free. ``keep(name, rows)`` stores a finished table and
    returns it as read back.
    """
    ids = {name: id_col for name, (id_col, _) in LOOKUP_TABLES.items()} | {"order_lines": "line_id"}
    tops = dict(reduce(DataFrame.union, [stored[name].agg(F.lit(name), F.coalesce(F.max(c), F.lit(0)).cast("long"))
                                           for name, c in ids.items()]).collect())  # five rows

    def renumbered(name: str, rows: DataFrame) -> DataFrame:
        return rows.withColumn(ids[name], F.col(ids[name]) + tops[name])

    def new_by_key(name: str, key: str) -> DataFrame:
        return batch[name].join(stored[name].select(key), key, "left_anti")

    new = {"customers": keep("customers", new_by_key("customers", "customer_id"))}
    target = {}
    for name, (_, columns) in LOOKUP_TABLES.items():
        fill = {"postal_code": "N/A"} if "postal_code" in columns else {}
        known = stored[name].select(*columns).fillna(fill) if fill else stored[name].select(*columns)
        rows = (batch[name].fillna(fill) if fill else batch[name]).join(known, list(columns), "left_anti")
        new[name] = keep(name, renumbered(name, rows))
        target[name] = stored[name].unionByName(new[name])
    products = pointed_anew(new_by_key("products", "product_id"), "category_id", batch["categories"], target["categories"],
                            ["category_name", "sub_category"])
    new["products"] = keep("products", pointed_anew(products, "supplier_id", batch["suppliers"], target["suppliers"], ["supplier_name"]))
    orders = pointed_anew(new_by_key("orders", "order_id"), "location_id", batch["locations"], target["locations"], PLACE)
    new["orders"] = keep("orders", pointed_anew(orders, "shipper_id", batch["shippers"], target["shippers"], ["ship_mode"]))
    lines = batch["order_lines"].join(new["orders"].select("order_id"), "order_id", "left_semi")
    new["order_lines"] = keep("order_lines", renumbered("order_lines", lines))
    return new


def append_batch(store: TableStore, batch: dict[str, DataFrame], quarantine: DataFrame | None = None) -> DataFrame:
    """Append to the eight stored tables what a batch of the same tables adds, or nothing at all.

    Stored rows stay and win. Columns a batch table lacks get their declared defaults. The new
    rows are written where no reader looks, checked beside the stored ones for keys, required
    columns, widths and references, and committed together; if a check fails, ``ValidationError``
    is raised and the store is as before. Rows of ``quarantine`` not stored yet are added to the
    table of that name. Returns (table_name, rows_before, rows_appended).
    """
    spark, run_id, stored = store.spark, new_run_id(), store.read_all()
    specs = {spec.name: spec for spec in NORMALIZED}
    batch = {name: with_defaults(batch[name], spec) for name, spec in specs.items()}

    def keep(name: str, rows: DataFrame) -> DataFrame:
        store.write(name, rows.select(*specs[name].names), run_id)
        return spark.read.parquet(store.table_dir(name, run_id))

    new = rows_to_append(batch, stored, keep)
    _require_valid(new, stored)
    before = _row_counts({name: stored[name] for name in specs}).withColumnRenamed("count", "rows_before")
    added = _row_counts(new).withColumnRenamed("count", "rows_appended")
    names = spark.createDataFrame([(name,) for name in specs], "table_name string")
    report = staged(names.join(before, "table_name", "left").join(added, "table_name", "left").fillna(0), "append-report")
    if quarantine is not None:
        place = ["src_file", "src_line", "loaded_at"]
        if "quarantine" in stored:
            quarantine = quarantine.join(stored["quarantine"].select(*place), place, "left_anti")
        store.write("quarantine", quarantine, run_id)
    store.commit(run_id, [*specs, *(["quarantine"] if quarantine is not None else [])], mode="append")
    return report


def append_export(store: TableStore, raw: DataFrame) -> DataFrame:
    """Clean an export, build its eight tables and append them, with unreadable rows in quarantine."""
    numbered = numbered_lines(raw)
    model = build_normalized(clean_rows(numbered), lambda name, df: staged(df, f"batch-{name}"))
    return append_batch(store, model.tables(), rejected_rows(numbered))


# Jobs over a folder of stored tables ------------------------------------------------

def _new_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, f"{shared_dir(spark)}/martline/databases/{new_run_id()}")


def create_order_database(spark: SparkSession, folder: str) -> DataFrame:
    """Create a new database below the shared folder and fill it from the stored snapshot."""
    return create_database(source_tables(spark, folder), _new_store(spark))


def append_export_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the order-entry tables into a new store and append the stored export to them."""
    store, run_id = _new_store(spark), new_run_id()
    for name, df in source_tables(spark, folder).items():
        store.write(name, df, run_id)
    store.commit(run_id, [spec.name for spec in NORMALIZED])
    return append_export(store, read_export(spark, folder))


# Reference SQL (DuckDB dialect) ----------------------------------------------------

def _value_match(name: str) -> str:
    columns = LOOKUP_TABLES[name][1]
    return " AND ".join(f"coalesce(d.{c}, 'N/A') = coalesce(n.{c}, 'N/A')" if c == "postal_code" else f"d.{c} = n.{c}" for c in columns)


_NEW = {name: f"SELECT 1 FROM n_{name} n WHERE NOT EXISTS (SELECT 1 FROM db_{name} d WHERE {_value_match(name)})" for name in LOOKUP_TABLES}
_NEW |= {name: f"SELECT 1 FROM n_{name} WHERE {key} NOT IN (SELECT {key} FROM db_{name})"
         for name, key in (("customers", "customer_id"), ("products", "product_id"), ("orders", "order_id"))}
_NEW["order_lines"] = "SELECT 1 FROM n_order_lines WHERE order_id NOT IN (SELECT order_id FROM db_orders)"

APPEND_EXPORT_TO_DATABASE_SQL = NORMALIZED_BUILD_SQL + " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, (SELECT count(*) FROM db_{spec.name}) AS rows_before, "
    f"(SELECT count(*) FROM ({_NEW[spec.name]}) x) AS rows_appended" for spec in NORMALIZED)


def _written_sql(spec: TableSpec) -> str:
    tests = [f"length({c.name}) <= {c.width}" if not c.nullable else f"({c.name} IS NULL OR length({c.name}) <= {c.width})"
             for c in spec.columns if c.width is not None]
    tests += [f"({k.column} IS NULL OR {k.column} IN (SELECT {k.parent_column} FROM w_{k.parent}))" for k in spec.foreign_keys]
    return f"w_{spec.name} AS (SELECT * FROM db_{spec.name} WHERE {' AND '.join(tests)})"


CREATE_ORDER_DATABASE_SQL = "WITH " + ", ".join(map(_written_sql, NORMALIZED)) + " UNION ALL ".join(
    f" SELECT '{spec.name}' AS table_name, (SELECT count(*) FROM w_{spec.name}) AS rows_written, "
    f"(SELECT count(*) FROM db_{spec.name}) - (SELECT count(*) FROM w_{spec.name}) AS rows_rejected" for spec in NORMALIZED)
