import datetime as dt
import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martline.functions.cleaning import null_if_token, parse_export_date, parse_plain_number, parse_quantity
from martline.functions.rounding import round_discount, round_money
from martline.operators.keys import first_by_key, with_dense_index
from martline.plans import clean
from martline.sources.export import EXPORT_COLUMNS, MissingColumnsError, conform_columns, header_map
from tests.compare import assert_same, duck_connection


def _export_rows(spark, rows):
    """Made-up export lines for the test: (src_line, overrides)."""
    base = {c: f"{c}-x" for c in EXPORT_COLUMNS}
    base.update(order_date="1/5/2014", ship_date="1/7/2014", sales="10.5", quantity="2",
                discount="0.1", profit="1", shipping_cost="2", postal_code="02134")
    data = []
    for line, over in rows:
        r = dict(base, **over)
        data.append(("export_20140110_000.csv", line, dt.datetime(2014, 1, 10, 1, 0)) +
                    tuple(r[c] for c in EXPORT_COLUMNS))
    schema = ("src_file string, src_line bigint, loaded_at timestamp_ntz, "
              + ", ".join(f"{c} string" for c in EXPORT_COLUMNS))
    return spark.createDataFrame(data, schema)


def test_dates_numbers_and_names(spark):
    df = spark.createDataFrame(
        [("1/5/2014",), ("2014-01-05",), ("1-5-2014 13:45",), (" 12/31/2014 1:02:03 ",),
         ("2/30/2013",), ("13/25/2013",), ("unknown",), ("0000-00-00",), ("1/1/13x",), (None,)],
        "d string")
    got = [r[0] for r in df.select(parse_export_date(F.col("d"))).collect()]
    assert got == [dt.date(2014, 1, 5), dt.date(2014, 1, 5), dt.date(2014, 1, 5),
                   dt.date(2014, 12, 31), None, None, None, None, None, None]
    nums = spark.createDataFrame([("1.5",), (" -2 ",), ("x",), ("1,234.50",), ("1..2",), ("TBD",),
                                  ("3.9",), ("-3.9",), (".5",)], "v string")
    vals = nums.select(parse_plain_number(F.col("v"), 0.0).alias("n"),
                       parse_quantity(F.col("v")).alias("q")).collect()
    assert [r["n"] for r in vals] == [1.5, -2.0, 0.0, 0.0, 0.0, 0.0, 3.9, -3.9, 0.5]
    assert [r["q"] for r in vals] == [1, -2, 1, 1, 1, 1, 3, -3, 0]


def test_clean_rows_and_quarantine(spark):
    raw = _export_rows(spark, [
        (1, {}),
        (2, {"customer_name": "NaN", "product_name": "Acme Pad", "postal_code": ""}),
        (3, {"order_date": "2/30/2013"}),
        (4, {"ship_date": "N/A", "order_date": "bad"}),
        (5, {"sales": "TBD", "quantity": "2.9", "city": "  Lyon "}),
    ])
    numbered = clean.numbered_lines(conform_columns(raw))
    rows = {r["seq"]: r for r in clean.clean_rows(numbered).collect()}
    assert sorted(rows) == [1, 2, 5]
    assert rows[2]["customer_name"] is None and rows[2]["supplier_name"] == "Acme"
    assert rows[2]["postal_code"] == "N/A" and rows[1]["postal_code"] == "02134"
    assert rows[5]["sales"] == 0.0 and rows[5]["quantity"] == 2 and rows[5]["city"] == "  Lyon "
    rejects = {r["src_line"]: r["reason"] for r in clean.rejected_rows(numbered).collect()}
    assert rejects == {3: "order_date", 4: "order_date, ship_date"}


def test_missing_required_column_raises(spark):
    raw = _export_rows(spark, [(1, {})]).drop("product_name")
    with pytest.raises(MissingColumnsError):
        conform_columns(raw)
    mapping = {c: (src, d) for c, src, d in header_map(["Row ID", "Sub-Category", "Freight"])}
    assert mapping["sub_category"] == ("sub_category", None)
    assert mapping["shipping_cost"] == ("freight", None)
    assert mapping["region"] == (None, "N/A") and mapping["sales"] == (None, "0")


def test_rounding_matches_exact_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.002,), (1.005,), (-2.675,), (100.0,)], "x double")
    got = df.select(round_money(F.col("x")).cast("string"), round_discount(F.col("x")).cast("string")).collect()
    assert [r[0] for r in got] == ["2.67", "0.12", "0.00", "1.00", "-2.67", "100.00"]
    assert [r[1] for r in got] == ["2.68", "0.13", "0.00", "1.01", "-2.68", "100.00"][:4] + [
        "-2.68", "100.00"]
    big = spark.createDataFrame([(1e12,)], "x double").select(round_money(F.col("x"))).first()[0]
    assert big is None


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_index_matches_row_number(spark, parts):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 503).alias("k"), F.col("id"))
    got = with_dense_index(df, ["k", "id"], "n", partitions=parts)
    want = df.withColumn("n", F.row_number().over(Window.orderBy("k", "id")).cast("long"))
    assert got.select("k", "id", "n").exceptAll(want).count() == 0
    assert got.count() == 500


def test_first_by_key_takes_smallest_order(spark):
    df = spark.createDataFrame([("a", 3, "late"), ("a", 1, None), ("b", 2, "only")],
                               "k string, seq int, v string")
    got = {r["k"]: r["v"] for r in first_by_key(df, ["k"], ["seq"], ["v"]).collect()}
    assert got == {"a": None, "b": "only"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cleaning_matches_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duck_connection(folder)
    assert_same(clean.clean_extract(spark, folder), con, clean.CLEAN_EXTRACT_SQL)
    assert_same(clean.extract_rejects(spark, folder), con, clean.EXTRACT_REJECTS_SQL)
    assert_same(clean.invalid_date_count(spark, folder), con, clean.INVALID_DATE_COUNT_SQL)


def test_cleaning_a_line_is_compiled(spark, data_root, capsys):
    # the JVM interprets methods of over 8000 bytes, which takes several times as long
    clean.typed_lines(clean.read_export(spark, f"{data_root}/sf0.001")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_missing_value_tokens_match_whole_cells(spark):
    cells = ["N/A", "", "null", "Null", " N/A", "N/A,NULL", ",", "None,", "n/a", None, "x"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = [r[0] for r in df.orderBy("i").select(null_if_token(F.col("c"))).collect()]
    assert got == [None, None, None, "Null", " N/A", "N/A,NULL", ",", "None,", None, None, "x"]
