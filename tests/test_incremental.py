import datetime as dt
import os

from martline.plans import clean, customer_history, reports
from martline.sources.store import TableStore


def _same(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_merge_resumes_and_matches_batch_history(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    raw = clean.read_export(spark, folder)
    store = TableStore(spark, os.path.join(scratch_dir, "hist"))
    assert customer_history.merge_deliveries(raw, store, max_steps=2) is False
    keys_before = {(r["customer_id"], r["customer_name"], r["segment"]): r["version_key"]
                   for r in customer_history.current_versions(store).collect()}
    assert customer_history.merge_deliveries(raw, store) is True
    merged = customer_history.current_versions(store)
    cols = ["customer_id", "customer_name", "segment", "valid_from", "valid_to", "is_current"]
    assert _same(merged, reports.customer_versions_from_orders(spark, folder), cols)
    after = {(r["customer_id"], r["customer_name"], r["segment"]): r["version_key"]
             for r in merged.collect()}
    assert all(after[k] == v for k, v in keys_before.items())
    assert len(set(after.values())) == len(after)
    # as it stood after an earlier delivery: the batch history of the deliveries up to it
    last = raw.filter("loaded_at < timestamp_ntz'2012-07-01 00:00:00'").selectExpr(
        "max(struct(loaded_at, src_file)) AS d").first()["d"]
    then = raw.filter(f"struct(loaded_at, src_file) <= struct(timestamp_ntz'{last['loaded_at']}', '{last['src_file']}')")
    past = customer_history.versions_as_of(store, delivery=last["src_file"])
    assert 0 < past.count() < merged.count()
    assert _same(past, reports.versions_from_orders(clean.unnumbered_clean_rows(then)), cols)
    assert _same(past, merged.join(past.select("version_key"), "version_key"), ["version_key", *cols[:3]])
    assert customer_history.versions_as_of(store, before="1999-01-01 00:00:00").count() == 0
