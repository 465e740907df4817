import os
from decimal import Decimal

from martline.plans import clean, normalized
from martline.sources.export import read_export_csv

# A made-up dirty export for the test: header variants, a doubled quote, accents,
# junk and fractional measures, an impossible date, an unreadable date and an empty one.
GOLDEN = """Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,City,State,Country,Postal Code,Market,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit,Freight,Order Priority
1,ORD1,12/29/2014,1/2/2015,Standard Class,CUS1,Ana Ruiz,Consumer,Boston,MA,USA,02134,US,East,PRD1,Office,Paper,Zenith Pad,2.675,2,0.125,1.5,0.5,Medium
2,ORD1,12/29/2014,1/5/2015,First Class,CUS1,Ana Ruiz,Consumer,Boston,MA,USA,02134,US,East,PRD2,Tech,Phones,"Comet 12"" phone, black",100,x,0.002,-20,3,High
3,ORD2,12/31/2014,12/30/2014,First Class,CUS2,José Lima,Corporate,São Paulo,SP,Brazil,,LATAM,South,PRD1,Office,Paper,Acme Pad,abc,2.9,,0,1,High
4,ORD3,1/3/2015,1/4/2015,Standard Class,CUS1,Ana Ruiz,Corporate,Boston,MA,USA,02139,US,East,PRD3,Office,Pens,Bolt Pen,10,1,0,2,1,Medium
5,ORD3,1/3/2015,1/4/2015,Standard Class,CUS3,Kim Lee,Consumer,Boston,MA,USA,02139,US,East,PRD3,Office,Pens,Bolt Pen,10,1,0,2,1,Medium
6,ORD4,2/30/2015,3/2/2015,Same Day,CUS4,Sam Roy,Consumer,Lyon,ARA,France,,EU,Central,PRD4,Tech,Copiers,Delta Copier,50,1,0,5,2,Low
7,ORD5,bad,,Same Day,CUS4,Sam Roy,Consumer,Lyon,ARA,France,,EU,Central,PRD4,Tech,Copiers,Delta Copier,50,1,0,5,2,Low
"""


def test_dirty_csv_end_to_end(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export_20150110_000.csv")
    with open(path, "w", encoding="latin-1") as f:
        f.write(GOLDEN)
    raw = read_export_csv(spark, path)
    assert sorted(r["src_line"] for r in raw.collect()) == list(range(1, 8))
    numbered = clean.numbered_lines(raw)
    rows = {r["row_id"]: r for r in clean.clean_rows(numbered).collect()}
    assert sorted(rows) == ["1", "2", "3", "4", "5"]
    assert rows["2"]["product_name"] == 'Comet 12" phone, black' and rows["2"]["quantity"] == 1
    assert rows["3"]["city"] == "São Paulo" and rows["3"]["postal_code"] == "N/A"
    assert rows["3"]["supplier_name"] == "Acme" and rows["3"]["sales"] == 0.0
    assert rows["3"]["quantity"] == 2 and rows["1"]["postal_code"] == "02134"
    assert rows["1"]["shipping_cost"] == 0.5
    cells = clean.invalid_date_cells(clean.typed_lines(raw)).collect()[0]
    assert (cells["rows"], cells["invalid_cells"], cells["rows_dropped"]) == (7, 3, 2)

    model = normalized.build_normalized(clean.clean_rows(numbered))
    assert sorted(r["supplier_name"] for r in model.suppliers.collect()) == [
        "Acme", "Bolt", "Comet", "Zenith"]
    assert {r["customer_id"]: r["segment"] for r in model.customers.collect()} == {
        "CUS1": "Consumer", "CUS2": "Corporate", "CUS3": "Consumer"}
    lines = {r["line_id"]: r for r in model.order_lines.collect()}
    assert lines[1]["sales"] == Decimal("2.67") and lines[1]["discount"] == Decimal("0.13")
    assert lines[2]["discount"] == Decimal("0.00")
    assert len(lines) == 5
