"""Erasing deleted persons leaves all else as it was."""

from __future__ import annotations

from orderlake.plans import erasure
from orderlake.sources.raw import RawTables

from tests.conftest import data_dir


def test_copies_hold_nothing_more_to_erase(spark):
    source = data_dir("sf0.001")
    first = {row.table_name: row for row in erasure.customer_erasure(spark, source).collect()}
    assert all(row.person_rows > 0 for row in first.values()) and first["shop_customers"].values_erased > 0
    raw = RawTables(spark, source)
    copies = {name: spark.table(f"ecommerce_silver.{name}_erased") for name in first}
    again = erasure.marked_rows(copies["shop_customers"], raw.orders, copies["order_reviews"], copies["customer_updates"])
    for name, marked in again.items():
        assert copies[name].count() == first[name].total_rows == raw.table(name).count()
        theirs = marked.where("_erase")
        assert theirs.count() == first[name].person_rows
        assert all(row[column] is None for row in theirs.collect() for column in erasure.PERSONAL[name])
        kept = [column for column in marked.columns if column not in (*erasure.PERSONAL[name], "_erase")]
        assert copies[name].select(kept).exceptAll(raw.table(name).select(kept)).count() == 0
