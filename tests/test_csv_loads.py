"""Tables read from CSV files load like Parquet tables, and rows that cannot be read are quarantined."""

import csv
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.sources.loading import ingest_all, load, load_and_write
from marketlens.sources.publish import committed, publish, read_published
from marketlens.sources.raw import RAW_SCHEMAS, read_raw
from marketlens.sources.records import csv_records


def write(table, lines):
    folder = tempfile.mkdtemp(prefix="marketlens-csv-")
    with open(f"{folder}/{table}.csv", "w") as out:
        out.write("\n".join([",".join(RAW_SCHEMAS[table].names), *lines]) + "\n")
    return folder


def test_unreadable_rows_go_to_quarantine(spark):
    # rows made up for the test
    folder = write("order_items", [
        "a,1,p,s,2018-01-02 10:00:00,10.50,1.00", "b,1,p,s,,\\N,2.00", "c,1,p,s,2018-01-02 10:00:00,abc,1.00",
        "d,1,p", "e,1,p,s,2018-01-02 10:00:00,1.00,1.00,extra", "f,one,p,s,soon,1.00,1.00", "g,1,p,s,2018-01-02 10:00:00,-1,1.00"])
    loaded = load("order_items", read_raw(spark, folder, "order_items", "csv"))
    assert sorted((r["order_id"], str(r["price"])) for r in loaded.typed.collect()) == [("a", "10.50"), ("b", "None")]
    rejects = {(r["reason"], r["column_name"]): r["record"] for r in loaded.rejects.where("reason <> 'wrong_field_count'").collect()}
    assert set(rejects) == {("unreadable_value", "price"), ("unreadable_value", "order_item_id"), ("negative_money", "price")}
    assert '"price":"abc"' in rejects["unreadable_value", "price"]
    counts = loaded.rejects.where("reason = 'wrong_field_count'").select("record").collect()
    assert sorted(r["record"] for r in counts) == ["d,1,p", "e,1,p,s,2018-01-02 10:00:00,1.00,1.00,extra"]


def test_quoted_line_breaks_and_quotes_survive(spark):
    # a review made up for the test
    folder = write("order_reviews", ['r,o,5,"Good, ""really""","first line\nsecond line",2018-01-02 00:00:00,2018-01-03 10:00:00'])
    row = load("order_reviews", read_raw(spark, folder, "order_reviews", "csv")).typed.first()
    assert (row["review_comment_title"], row["review_comment_message"]) == ('Good, "really"', "first line\nsecond line")


@pytest.mark.parametrize("split_bytes", [60, 1000, 10**8])
def test_records_of_any_split_are_those_of_a_csv_reader(spark, split_bytes):
    # fields made up for the test
    pick = random.Random(split_bytes)
    fields = ["", "plain", 'quo"te', "comma, here", "break\nhere", "\r\n", "\n\n", '"', 'a "quoted\nword"', "é\\", "long\n" * 40]
    rows = [[pick.choice(fields) for _ in range(3)] for _ in range(300)]
    folder = tempfile.mkdtemp(prefix="marketlens-csv-")
    for number in (0, 1):
        with open(f"{folder}/{number}.csv", "w", newline="") as out:
            csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows([["a", "b", "c"], *rows[number::2]])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = csv_records(spark, folder)
        records = [row[0] for row in found.collect()]
        assert found.rdd.getNumPartitions() > 50 or split_bytes > 60
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(next(csv.reader(io.StringIO(record, newline=""))) for record in records) == sorted(rows)


def test_a_line_break_in_a_city_keeps_its_row_whole(spark):
    # a customer made up for the test
    folder = write("customers", ['c,p,1000,"sao\npaulo",SP', 'd,p,1000,"",SP'])
    loaded = load("customers", read_raw(spark, folder, "customers", "csv"))
    assert sorted((r["customer_id"], r["customer_city"]) for r in loaded.typed.collect()) == [("c", "sao\npaulo"), ("d", None)]
    assert loaded.rejects.count() == 0


def test_csv_and_parquet_snapshots_load_alike(spark, data_dir):
    source, folder = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="marketlens-csv-")
    for table, kinds in RAW_SCHEMAS.items():
        rows = spark.read.schema(kinds).parquet(f"{source}/{table}.parquet")
        texts = [F.col(c).cast("string").alias(c) for c in rows.columns]
        rows.select(*texts).write.option("header", "true").option("escape", '"').csv(f"{folder}/{table}.csv")
    runs = [ingest_all(spark, base, tempfile.mkdtemp(prefix="marketlens-tables-"), fmt=fmt)
            for base, fmt in ((source, "parquet"), (folder, "csv"))]
    assert sorted(map(tuple, runs[0].collect())) == sorted(map(tuple, runs[1].collect()))


def test_outputs_are_made_from_rows_parsed_once(spark):
    # payments made up for the test
    folder, out = write("order_payments", ["a,1,boleto,1,2.50", "b,1,boleto", "c,1,boleto,1,-1"]), tempfile.mkdtemp(prefix="marketlens-tables-")
    run = load_and_write(spark, folder, out, "order_payments", "first", "csv")
    assert (run.rows_read, run.typed.n_rows, run.rejects.n_rows) == (3, 1, 2)
    parsed = committed(spark, out, "order_payments__parsed", "first")
    assert parsed and parsed.n_rows == 3
    again = load_and_write(spark, folder, out, "order_payments", "first", "csv")
    assert again.typed.skipped and again.typed.path == run.typed.path


def test_only_rows_whose_key_repeats_are_shuffled(spark, capsys):
    # customers made up for the test: one alone, one given twice, one with two cities
    folder = write("customers", ["a,p,1,rio,RJ", "b,p,1,rio,RJ", "b,p,1,rio,RJ", "c,p,1,rio,RJ", "c,p,1,bahia,BA"])
    out = tempfile.mkdtemp(prefix="marketlens-tables-")
    raw = read_raw(spark, folder, "customers", "csv")
    loaded = load("customers", raw, lambda repeated: read_published(spark, publish(repeated, out, "repeated", "first")))
    assert sorted(r["customer_id"] for r in loaded.typed.collect()) == ["a", "b"]
    assert [r["reason"] for r in loaded.rejects.collect()] == ["conflicting_rows"] * 2
    assert sorted(map(tuple, loaded.repeated_keys.collect())) == [("b", 2), ("c", 2)]
    loaded.typed.where("customer_city = 'rio'").explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan
