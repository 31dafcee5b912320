"""CSV reading with declared schemas, decode errors, header checks and profiles."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from orderlake.plans.bronze import load_decodable_orders, load_orders_csv
from orderlake.sources import csv as csvsrc
from orderlake.sources.profile import profile_csv, record_counts
from orderlake.sources.schemas import ORDERS

from tests.conftest import data_dir

KVT = "k string, v string, ts timestamp"


def write(folder, name, text, encoding="utf-8"):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


def test_declared_schema_decoding(spark, scratch_dir):
    text = ("k,v,ts\n1,a,2020-01-02 03:04:05\n,b,\n3,c,nope\n4,d\n"
            "5,e,2020-01-02 03:04:05,extra\n6,\"\",2020-01-02\n")
    path = write(scratch_dir, "kvt.csv", text)
    rows = csvsrc.read_csv(spark, path, spark.createDataFrame([], KVT).schema).orderBy(F.col("k").asc_nulls_first())
    got = [tuple(r) for r in rows.collect()]
    t = dt.datetime(2020, 1, 2, 3, 4, 5)
    assert got == [(None, "b", None), ("1", "a", t), ("3", "c", None), ("4", "d", None), ("5", "e", t),
                   ("6", None, dt.datetime(2020, 1, 2))]


def test_missing_path_raises_file_not_found(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        csvsrc.read_csv(spark, os.path.join(scratch_dir, "nothing", "*.csv"))


def test_folder_and_glob_paths_are_accepted(spark, scratch_dir):
    write(scratch_dir, "a.csv", "k,v,ts\n1,a,\n")
    write(scratch_dir, "b.csv", "k,v,ts\n2,b,\n")
    schema = spark.createDataFrame([], KVT).schema
    assert csvsrc.read_csv(spark, scratch_dir, schema).count() == 2
    assert csvsrc.read_csv(spark, os.path.join(scratch_dir, "a*.csv"), schema).count() == 1


def test_decode_errors_find_malformed_records_whatever_is_selected(spark, scratch_dir):
    header = ",".join(ORDERS.fieldNames())
    # Made-up records for the test: two well formed, three malformed.
    lines = [header, "o1,c1,delivered,2017-01-05 10:00:00,,,,2017-02-01",
             "o2,c2,created,2017-01-05,,,,2017-02-01 00:00:00",
             "o3,c3,delivered,2017-02-30 10:00:00,,,,2017-03-01",
             "o4,c4,shipped",
             "o5,c5,shipped,2017-01-05 10:00:00,,,,2017-02-01,9"]
    write(scratch_dir, "orders.csv", "\n".join(lines) + "\n")
    errors = csvsrc.decode_errors(spark, os.path.join(scratch_dir, "*.csv"))
    got = sorted((r.record.split(",")[0], r.reason) for r in errors.collect())
    assert got == [("o3", "bad_timestamp"), ("o4", "field_count"), ("o5", "field_count")]
    assert errors.select("reason").count() == 3
    loaded = csvsrc.read_csv(spark, os.path.join(scratch_dir, "*.csv"))
    assert loaded.select("order_id").count() == 5


def test_header_check_statuses(spark, scratch_dir):
    names = ORDERS.fieldNames()
    write(scratch_dir, "ok.csv", "﻿" + ",".join(names) + "\n")
    swapped = [names[1], names[0], *names[2:]]
    write(scratch_dir, "swapped.csv", ",".join(swapped) + "\n")
    write(scratch_dir, "upper.csv", ",".join(["ORDER_ID", *names[1:]]) + "\n")
    write(scratch_dir, "dropped.csv", ",".join(names[:-1]) + "\n")
    report = {r.file_name: r for r in csvsrc.check_headers(spark, os.path.join(scratch_dir, "*.csv"), names).collect()}
    assert report["ok.csv"].status == "ok" and report["ok.csv"].header == names
    assert report["swapped.csv"].status == "reordered"
    assert report["upper.csv"].status == "mismatch"
    assert report["upper.csv"].missing == ["order_id"] and report["upper.csv"].unexpected == ["ORDER_ID"]
    assert report["dropped.csv"].missing == [names[-1]]


def test_load_checked_skips_files_that_are_not_ok(spark, scratch_dir):
    names = ORDERS.fieldNames()
    write(scratch_dir, "good.csv", ",".join(names) + "\no1,c1,delivered,2017-01-05,,,,2017-02-01\n")
    write(scratch_dir, "bad.csv", ",".join(reversed(names)) + "\nx,y,z,,,,,\n")
    rows, report = csvsrc.load_checked(spark, scratch_dir, names)
    assert [r.order_id for r in rows.collect()] == ["o1"]
    assert report.where("status != 'ok'").count() == 1


def test_profile_counts_records_not_lines(spark, scratch_dir):
    write(scratch_dir, "multi.csv", 'a,b\n1,"line one\nline two"\n\n2,"say ""hi"""\n')
    write(scratch_dir, "bom.csv", "﻿x,,x\n1,2,3\n")
    write(scratch_dir, "header_only.csv", "p,q\n")
    write(scratch_dir, "empty.csv", "")
    write(scratch_dir, "_hidden.csv", "a\n1\n")
    os.makedirs(os.path.join(scratch_dir, "sub"))
    write(os.path.join(scratch_dir, "sub"), "inner.csv", "a\n1\n")
    got = {r.file_name: (r.row_count, r.column_count, r.columns) for r in profile_csv(spark, scratch_dir).collect()}
    assert got == {"multi.csv": (2, 2, ["a", "b"]), "bom.csv": (1, 3, ["x", "", "x"]),
                   "header_only.csv": (0, 2, ["p", "q"])}


def test_orders_round_trip_through_csv(spark, scratch_dir):
    orders = spark.read.parquet(os.path.join(data_dir("sf0.001"), "shop_orders.parquet"))
    csvsrc.write_csv(orders, os.path.join(scratch_dir, "export"))
    back = csvsrc.read_csv(spark, os.path.join(scratch_dir, "export"))
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_wide_headers_and_names_with_spaces(spark, scratch_dir):
    names = [f"a_rather_long_column_name_{k}" for k in range(5000)]
    write(scratch_dir, "a b.csv", ",".join(names) + "\n" + "," * 4999 + "\n")
    (row,) = profile_csv(spark, scratch_dir).collect()
    assert (row.row_count, row.columns) == (1, names)


def test_an_empty_folder_leaves_the_bronze_table_alone(spark, scratch_dir):
    header = ",".join(ORDERS.fieldNames())
    path = write(os.path.join(scratch_dir, "full"), "orders.csv", f"{header}\no1,c1,created,2017-01-05,,,,2017-02-01\n")
    assert load_orders_csv(spark, path, prefix="emptytest", single_file=True).count() == 1
    os.makedirs(os.path.join(scratch_dir, "empty"))
    with pytest.raises(FileNotFoundError):
        load_orders_csv(spark, os.path.join(scratch_dir, "empty"), prefix="emptytest")
    with pytest.raises(ValueError):
        load_orders_csv(spark, os.path.join(scratch_dir, "full"), prefix="emptytest", single_file=True)
    assert spark.table("emptytest_bronze.orders").count() == 1


def test_only_the_first_line_is_a_header_and_good_records_load(spark, scratch_dir):
    header = ",".join(csvsrc.ORDERS.fieldNames())
    good = 'o1,"c,1",delivered,2017-01-05 10:00:00,,,,2017-02-01'
    with open(os.path.join(scratch_dir, "orders.csv"), "w") as file:
        file.write("\n".join([header, good, header, "o2,c2,shipped,2017-02-31,,,,", "o3,c3", ""]))
    quarantine = load_decodable_orders(spark, scratch_dir, prefix="decodetest")
    assert sorted((row.record, row.reason) for row in quarantine.collect()) == [
        ("o2,c2,shipped,2017-02-31,,,,", "bad_timestamp"), ("o3,c3", "field_count"), (header, "bad_timestamp")]
    (row,) = spark.table("decodetest_bronze.orders_decoded").collect()
    assert (row.order_id, row.customer_id, row.order_approved_at, str(row.order_purchase_timestamp)) == (
        "o1", "c,1", None, "2017-01-05 10:00:00")


def test_failed_casts_are_null_and_named(spark):
    schema = StructType([StructField("id", StringType()), StructField("n", IntegerType()), StructField("at", TimestampType())])
    rows = [(" a ", " 7 ", " 2017-01-05 10:00:00 "), ("b", "n/a", "2017-02-31 00:00:00"), (None, " ", None), ("c", "1", "2017-01-05")]
    found = csvsrc.cast_fields(spark.createDataFrame(rows, "id STRING, n STRING, at STRING"), schema)
    assert [(row.id, row.n, row["at"] and str(row["at"]), row.failed_casts) for row in found.collect()] == [
        (" a ", 7, "2017-01-05 10:00:00", []), ("b", None, None, ["n", "at"]), (None, None, None, []),
        ("c", 1, "2017-01-05 00:00:00", [])]


def test_headers_are_what_the_multi_line_reader_sees(spark, scratch_dir):
    write(scratch_dir, "blank first.csv", "\n\na,b\n1,2\n")
    write(scratch_dir, "line[1].csv", '"first\nname","say ""hi"", all",,x\r\n1,2,3,4\r\n')
    write(scratch_dir, "mark.csv", "\ufeffp,q\n")
    write(scratch_dir, "only_blank.csv", "\n\n")
    write(scratch_dir, "long.csv", "\n" * 40 + '"' + "a\n" * 500 + '",b\n1,2\n')
    found = {unquote(row.file_name): row.header for row in csvsrc.file_headers(spark, os.path.join(scratch_dir, "*.csv")).collect()}
    assert found == {"blank first.csv": ["a", "b"], "line[1].csv": ["first\nname", 'say "hi", all', "", "x"],
                     "mark.csv": ["p", "q"], "only_blank.csv": [], "long.csv": ["a\n" * 500, "b"]}


def test_records_are_counted_in_all_blocks_of_a_file_at_once(spark, scratch_dir):
    # made-up records with line breaks, blank lines and stray marks inside and outside of quotes
    records = ['1,"a\n\n""b"",\n",c', '2,5" pipe,x', '', '3,"x","y\nz"', ' ', '4,"a" b,"\n"', '5,,', '6,"ab"c,"d,\ne"'] * 40
    write(scratch_dir, "plain.csv", "\n".join(["k,v,w", *records]))
    write(scratch_dir, "marked.csv", "\ufeff" + "\n".join(['"k\nl",v', *records, ""]).replace("\n", "\r\n"))
    write(scratch_dir, "open.csv", 'k,v\n1,2\n3,"never closed\n4,5\n')
    expected = {name: spark.read.option("multiLine", True).option("escape", '"').schema("k STRING").csv(
        os.path.join(scratch_dir, name)).count() - 1 for name in ("plain.csv", "marked.csv", "open.csv")}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    try:
        assert {row.file_name: row.row_count for row in record_counts(spark, scratch_dir).collect()} == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_file_in_parts_is_profiled_and_checked_as_one(spark, scratch_dir):
    rows = spark.range(100).selectExpr("CAST(id AS STRING) AS order_id", "'a,b' AS customer_id").repartition(3)
    csvsrc.write_csv(rows, os.path.join(scratch_dir, "orders.csv"))
    assert [tuple(row) for row in profile_csv(spark, scratch_dir).collect()] == [
        ("orders.csv", 100, 2, ["order_id", "customer_id"])]
    loaded, report = csvsrc.load_checked(spark, scratch_dir, rows.columns, rows.schema)
    assert [(row.file_name, row.status) for row in report.collect()] == [("orders.csv", "ok")]
    assert loaded.groupBy("_source_file").count().collect() == [("orders.csv", 100)]
