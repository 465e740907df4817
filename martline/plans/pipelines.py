"""The loads: export to normalized tables, database to star schema, and both in turn.

A load validates what it built, writes each table into one new snapshot run
(parents before children, dimensions before the fact), commits the run, and
returns one row per written table with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.operators.quality import constraint_counts, orphans, violation_reason, with_defaults
from martline.plans.clean import TYPED_LINES_SQL as _TYPED_SQL
from martline.plans.clean import clean_rows, invalid_date_cells, numbered_lines, read_export, rejected_rows
from martline.plans.normalized import NORMALIZED_BUILD_SQL as _NORM
from martline.plans.normalized import NormalizedModel, build_normalized
from martline.plans.reports import FOREIGN_KEYS
from martline.plans.star import STAR_BUILD_SQL as _STAR_SQL
from martline.plans.star import build_dimensions, facts_from, rejects_from, resolve_lines
from martline.schemas import FACT_SALES, NORMALIZED, STAR
from martline.session import shared_dir, staged
from martline.sources.store import TableStore, new_run_id
from martline.sources.tables import source_tables

COUNT_SCHEMA = "table_name string, rows_written bigint"


class ValidationError(RuntimeError):
    """A built table breaks a declared key, NOT NULL column, width or foreign key."""


def table_checks(tables: dict[str, DataFrame], specs) -> dict[str, dict]:
    """Row count, repeated keys and spec violations of each table, in one job.

    Each table contributes one aggregate row; the rows are unioned so Spark
    plans all checks together.
    """
    parts = []
    for spec in specs:
        df = tables[spec.name]
        key = F.struct(*spec.key)
        null_key = F.lit(False)
        for k in spec.key:
            null_key = null_key | F.col(k).isNull()
        reason = violation_reason(df, spec)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_distinct(key).alias("keys"),
                            F.count_if(null_key).alias("null_keys"),
                            F.count_if(reason != "").alias("violations"),
                            F.max(F.when(reason != "", reason)).alias("reason"))
                     .select(F.lit(spec.name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["table_name"]: r.asDict() for r in out.collect()}


def declared_orphans(tables: dict[str, DataFrame], spec, parents: TableStore | None = None) -> list[str]:
    """The foreign keys declared in ``spec`` that have rows without a parent. Parents are
    taken from ``tables``, or else from a store; a key without either is not checked."""
    broken = []
    for key in spec.foreign_keys:
        parent = tables.get(key.parent)
        if parent is None and parents is not None and parents.has(key.parent):
            parent = parents.read(key.parent)
        if parent is None:
            continue
        child = tables[spec.name].select(F.col(key.column).alias("_fk")).dropna()
        if child.join(parent.select(F.col(key.parent_column).alias("_fk")), "_fk", "left_anti").limit(1).count():
            broken.append(f"{spec.name}.{key.column} has no parent")
    return broken


def orphan_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Children without a parent per foreign key, in one job."""
    parts = [orphans(tables[child], fk, tables[parent], pk, key, f"{child}.{fk}")
             .groupBy("fk_column").count()
             for child, fk, parent, pk, key in FOREIGN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["fk_column"]: r["count"] for r in out.collect()}


def validate(tables: dict[str, DataFrame], specs, foreign_keys: bool) -> dict[str, int]:
    """Raise unless keys are unique and present, NOT NULL columns and widths hold, and
    (optionally) every foreign key finds its parent. Returns row counts."""
    checks = table_checks(tables, specs)
    problems = []
    for name, c in checks.items():
        if c["keys"] != c["rows"] or c["null_keys"]:
            problems.append(f"{name}: key not unique")
        if c["violations"]:
            problems.append(f"{name}: {c['reason']}")
    if foreign_keys:
        problems += [f"{fk} has no parent" for fk, n in orphan_counts(tables).items() if n]
    if problems:
        raise ValidationError("; ".join(problems))
    return {name: c["rows"] for name, c in checks.items()}


def load_normalized_model(spark: SparkSession, raw: DataFrame, store: TableStore,
                          run_id: str | None = None) -> tuple[NormalizedModel, DataFrame]:
    """Build, validate and write the normalized tables and their rejects as one run, with the
    export rows whose dates cannot be read in ``quarantine``.

    The tables are written into the new run's folders, which no reader sees
    until the commit; the written files are validated (keys, NOT NULL
    columns, widths, foreign keys) and the run is committed only when all of
    them hold.
    """
    run_id = run_id or new_run_id()
    written = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        store.write(name, df, run_id)
        written[name] = spark.read.parquet(store.table_dir(name, run_id))
        return written[name]

    numbered = numbered_lines(raw)
    store.write("quarantine", rejected_rows(numbered), run_id)
    model = build_normalized(clean_rows(numbered), write)
    counts = validate(written, NORMALIZED, foreign_keys=True)
    store.write("normalized_rejects", model.rejects, run_id)
    store.commit(run_id, [*written, "normalized_rejects", "quarantine"])
    result = NormalizedModel(**written,
                             rejects=spark.read.parquet(store.table_dir("normalized_rejects", run_id)))
    rows = [(name, counts[name]) for name in written]
    return result, spark.createDataFrame(rows, COUNT_SCHEMA)


STAR_ORDER = ("dim_date", "dim_product", "dim_customer", "dim_location", "dim_shipmode")


def write_star(spark: SparkSession, src: dict[str, DataFrame], store: TableStore,
               run_id: str) -> dict[str, DataFrame]:
    """Build the calendar, the four dimensions, the fact and its rejects and write them as
    one run, not yet committed. Returns the tables as written.

    Raises before writing anything when the source has no orders. The fact
    resolves its keys against the dimensions as written.
    """
    dims = build_dimensions(spark, src)
    tables = {}

    def write(name: str, df: DataFrame) -> None:
        store.write(name, df, run_id)
        tables[name] = spark.read.parquet(store.table_dir(name, run_id))

    for name in STAR_ORDER:
        write(name, getattr(dims, name))
        setattr(dims, name, tables[name])
    resolved = staged(resolve_lines(src, dims), "resolved-lines")
    write("fact_sales", facts_from(resolved, resolved_is_stored=True))
    write("fact_rejects", rejects_from(resolved))
    return tables


def load_star_schema(spark: SparkSession, src: dict[str, DataFrame], store: TableStore,
                     run_id: str | None = None) -> DataFrame:
    """Write the star schema and commit it if its declared keys, columns and references hold."""
    run_id = run_id or new_run_id()
    tables = write_star(spark, src, store, run_id)
    checked = validate(tables, STAR, foreign_keys=False)
    if broken := declared_orphans(tables, FACT_SALES):
        raise ValidationError("; ".join(broken))
    counts = [(name, checked[name] if name in checked else df.count()) for name, df in tables.items()]
    store.commit(run_id, [n for n, _ in counts])
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, f"{shared_dir(spark)}/martline/{purpose}")


def load_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one over the stored export; writes below the shared folder."""
    _, counts = load_normalized_model(spark, read_export(spark, folder), _store(spark, "normalized"))
    return counts


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two over the stored order-entry tables; writes below the shared folder."""
    return load_star_schema(spark, source_tables(spark, folder), _store(spark, "star"))


def check_star_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema, count the rows that break each declared constraint, and
    publish the tables only if there are none."""
    store, run_id = _store(spark, "star"), new_run_id()
    tables = write_star(spark, source_tables(spark, folder), store, run_id)
    counts = constraint_counts(tables, STAR)
    # the calendar's texts are made here, not read
    report = staged(counts.filter((F.col("table_name") != "dim_date") | (F.col("kind") != "width")), "star-constraints")
    if report.filter("violations > 0").isEmpty():
        store.commit(run_id, list(tables))
    return report


def extract_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Both stages in turn: stage two reads the eight tables stage one committed.

    If stage two fails, stage one's committed tables stay and the error is raised.
    """
    store = _store(spark, "warehouse")
    model, normalized_counts = load_normalized_model(spark, read_export(spark, folder), store)
    star_counts = load_star_schema(spark, model.tables(), store)
    return normalized_counts.unionByName(star_counts)


def audit_metrics(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Stage one's load report as (metric, value) rows."""
    numbered = numbered_lines(raw)
    clean = clean_rows(numbered)
    model = build_normalized(clean)
    invalid = invalid_date_cells(numbered).agg(F.sum("invalid_cells")).first()[0] or 0
    skipped = (clean.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
               .join(model.orders.select("order_id"), "order_id", "left_anti").count())
    from martline.operators.keys import first_by_key
    first_pairs = first_by_key(clean.filter(F.col("product_id").isNotNull()), ["product_id"],
                               ["seq"], ["category", "sub_category"])
    cats = model.categories.select(F.col("category_name").alias("category"), "sub_category")
    unresolved = (first_pairs.select("category", "sub_category").distinct()
                  .join(cats, ["category", "sub_category"], "left_anti").count())
    metrics = [("rows_read", numbered.count()), ("invalid_date_cells", int(invalid)),
               ("rows_clean", clean.count()), ("orders_skipped", skipped),
               ("category_pairs_unresolved", unresolved), ("lines_rejected", model.rejects.count())]
    metrics += [(f"written_{n}", df.count()) for n, df in model.tables().items()]
    return spark.createDataFrame(metrics, "metric string, value bigint")


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit_metrics(spark, read_export(spark, folder))


def insert_ignore(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """The rows a batch adds to a stored table: those whose key is not stored yet.

    The stored row wins on a repeated key; the batch itself must hold one row per key.
    """
    return batch.join(stored.select(*key), key, "left_anti")


def insert_ignore_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Copy db_customers into a new store, append the customers of the export it does not
    hold yet, and return the stored table."""
    from martline.plans.clean import clean_extract_unnumbered
    from martline.plans.normalized import customers
    stored = source_tables(spark, folder)["customers"].select("customer_id", "customer_name",
                                                             "segment")
    batch = customers(clean_extract_unnumbered(spark, folder))
    store, run_id = _store(spark, f"customers/{new_run_id()}"), new_run_id()
    store.write("customers", stored, run_id)
    store.commit(run_id, ["customers"])
    append_new_rows(store, "customers", batch, ["customer_id"])
    return store.read("customers")


def append_new_rows(store: TableStore, name: str, batch: DataFrame, key: list[str],
                    run_id: str | None = None) -> int:
    """Append to a stored table only the batch rows with a new key; returns how many."""
    run_id = run_id or new_run_id()
    new = insert_ignore(store.read(name), batch, key).checkpoint(eager=True)
    store.write(name, new, run_id)
    store.commit(run_id, [name], mode="append")
    return new.count()


def create_tables(spark: SparkSession, store: TableStore, specs, run_id: str | None = None) -> None:
    """Create the declared tables empty, with their schemas, as one committed run.

    Committing replaces whatever the store showed for those tables, which is how
    a star schema is reset before a full load.
    """
    run_id = run_id or new_run_id()
    for spec in specs:
        store.write(spec.name, spark.createDataFrame([], spec.schema), run_id)
    store.commit(run_id, [spec.name for spec in specs])


def append_strict(store: TableStore, spec, df: DataFrame, run_id: str | None = None) -> int:
    """Append every row of ``df`` to a stored table, or nothing at all. Columns that ``df``
    lacks get their declared defaults.

    The rows are staged, then the staged rows together with the stored ones are
    checked for key repeats, NULL in NOT NULL columns, too wide values and parents
    missing from the store; any
    violation raises and the staged run is never committed.
    """
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    store.write(spec.name, with_defaults(df, spec), run_id)
    staged = spark.read.parquet(store.table_dir(spec.name, run_id))
    combined = store.read(spec.name).unionByName(staged) if store.has(spec.name) else staged
    validate({spec.name: combined}, [spec], foreign_keys=False)
    if broken := declared_orphans({spec.name: staged}, spec, store):
        raise ValidationError("; ".join(broken))
    store.commit(run_id, [spec.name], mode="append")
    return staged.count()


# Reference SQL (DuckDB dialect) ----------------------------------------------------

_NORMALIZED_NAMES = ("customers", "locations", "shippers", "suppliers", "categories", "products",
                     "orders", "order_lines")

LOAD_NORMALIZED_SQL = _NORM + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_written FROM n_{n}" for n in _NORMALIZED_NAMES)

LOAD_STAR_SQL = _STAR_SQL + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_written FROM {cte}" for n, cte in (
        ("dim_date", "d_date"), ("dim_product", "d_product"), ("dim_customer", "d_customer"),
        ("dim_location", "d_location"), ("dim_shipmode", "d_shipmode"),
        ("fact_sales", "f_sales"), ("fact_rejects", "f_rejects")))

LOAD_AUDIT_SQL = _NORM + f""", typed AS ({_TYPED_SQL}),
metrics AS (
  SELECT 'rows_read' AS metric, count(*) AS value FROM typed
  UNION ALL SELECT 'invalid_date_cells', CAST(sum(CAST(order_date IS NULL AS BIGINT)
                                                  + CAST(ship_date IS NULL AS BIGINT)) AS BIGINT) FROM typed
  UNION ALL SELECT 'rows_clean', count(*) FROM clean
  UNION ALL SELECT 'orders_skipped', count(*) FROM (
    SELECT DISTINCT order_id FROM clean WHERE order_id IS NOT NULL
    EXCEPT SELECT order_id FROM n_orders) s
  UNION ALL SELECT 'category_pairs_unresolved', count(*) FROM (
    SELECT DISTINCT category, sub_category FROM first_products f
    WHERE NOT EXISTS (SELECT 1 FROM n_categories c WHERE c.category_name = f.category
                      AND c.sub_category = f.sub_category)) u
  UNION ALL SELECT 'lines_rejected', count(*) FROM n_rejects
  {' '.join(f"UNION ALL SELECT 'written_{n}', count(*) FROM n_{n}" for n in _NORMALIZED_NAMES)})
SELECT metric, CAST(value AS BIGINT) AS value FROM metrics
"""

INSERT_IGNORE_CUSTOMERS_SQL = _NORM + """
SELECT customer_id, customer_name, segment FROM db_customers
UNION ALL
SELECT customer_id, customer_name, segment FROM n_customers
WHERE customer_id NOT IN (SELECT customer_id FROM db_customers)
"""

_STAR_TABLES = {"dim_date": "d_date", "dim_product": "d_product", "dim_customer": "d_customer",
                "dim_location": "d_location", "dim_shipmode": "d_shipmode", "fact_sales": "f_sales"}


def _constraint_sql(spec) -> list[str]:
    table = _STAR_TABLES[spec.name]
    tests = [(kind, ", ".join(key), f"({', '.join(key)}) IN (SELECT ({', '.join(key)}) FROM {table} GROUP BY ALL HAVING count(*) > 1)")
             for kind, key in [("primary key", spec.key), *[("unique", u) for u in spec.unique]]]
    tests += [("foreign key", k.column, f"{k.column} NOT IN (SELECT {k.parent_column} FROM {_STAR_TABLES[k.parent]})")
              for k in spec.foreign_keys]
    tests += [("not null", c.name, f"{c.name} IS NULL") for c in spec.columns if not c.nullable]
    tests += [("width", c.name, f"length({c.name}) > {c.width}") for c in spec.columns
              if c.width is not None and spec.name != "dim_date"]
    return [f"SELECT '{spec.name}' AS table_name, '{kind}' AS kind, '{columns}' AS column_names, "
            f"count(*) AS rows_checked, (SELECT count(*) FROM {table} WHERE {test}) AS violations FROM {table}"
            for kind, columns, test in tests]


CHECK_STAR_CONSTRAINTS_SQL = _STAR_SQL + " UNION ALL ".join(part for spec in STAR for part in _constraint_sql(spec))
