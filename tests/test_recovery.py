"""Recovered rows, defaulted measures, exported tables, master records and drivers of sales."""
import datetime as dt
import os

import pytest

from martline.plans import operations, recovery
from martline.plans.clean import clean_extract, clean_export
from martline.sources.export import EXPORT_COLUMNS, read_export_csv
from tests.compare import assert_same, duck_connection


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", [
    (recovery, "defaulted_measures"), (recovery, "recover_rejected_rows"), (recovery, "database_to_export"),
    (operations, "sales_change_drivers")])
def test_matches_reference_sql(spark, data_root, table, module, name):
    folder = os.path.join(data_root, table)
    assert_same(getattr(module, name)(spark, folder), duck_connection(folder), getattr(module, name.upper() + "_SQL"))


def test_exported_files_load_again(spark, scratch_dir):
    # made-up cells with everything that a CSV file could lose
    odd = ['a,b', 'say "hi"', 'two\nlines', 'dos\r\nlines', '  blanks ', 'Łódź 東京', 'back\\slash', "\\", '#1', '"']
    dated = {"order_date": "1/2/2015", "ship_date": "12/3/2015", "sales": "-1234.50", "quantity": "3"}
    rows = [tuple(str(i) if c == "row_id" else dated.get(c, "0.10" if c in recovery.MEASURES else text)
                  for c in EXPORT_COLUMNS) for i, text in enumerate(odd)]
    recovery.write_export_csv(spark.createDataFrame(rows, [*EXPORT_COLUMNS]), f"{scratch_dir}/files")
    back = {r["row_id"]: r for r in clean_export(
        read_export_csv(spark, f"{scratch_dir}/files", "UTF-8", multi_line=True)).collect()}
    assert len(back) == len(odd)
    for i, text in enumerate(odd):
        row = back[str(i)]
        assert [row[c] for c in ("city", "product_name", "order_priority")] == [text] * 3
        assert (row["order_date"], row["sales"], row["quantity"], row["profit"]) == (dt.date(2015, 1, 2), -1234.5, 3, 0.1)


def test_broken_references_are_set_aside(spark, data_root):
    tables = recovery.source_tables(spark, f"{data_root}/sf0.001")
    gone = tables["customers"].orderBy("customer_id").limit(3)
    tables["customers"] = tables["customers"].join(gone, "customer_id", "left_anti")
    whole, broken = recovery.export_cells(tables)
    want = tables["order_lines"].join(tables["orders"].join(gone, "customer_id", "left_semi"), "order_id", "left_semi")
    assert broken.count() == want.count() > 0
    assert whole.count() + broken.count() == tables["order_lines"].count()
