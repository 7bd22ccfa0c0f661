"""The archive file and tables filled by several loads, on sales made up for these tests."""

from __future__ import annotations

import itertools
from datetime import datetime

import pytest

from ledgerlake.operators.clean import clean_sales
from ledgerlake.schema import CLEAN_COLUMNS, TRANSACTIONS_SCHEMA
from ledgerlake.sources import archive
from ledgerlake.sources.archive import read_coded, write_archive
from ledgerlake.sources.loads import load_sales, read_sales
from ledgerlake.storage import finished_folders, list_files

ODD = [None, "", " ", " padded ", "a,b", 'say "hi"', '"', "\\", "\\N", "\\\\n", "line\nbreak\r\nand\rmore", "\n", "é 😀", "\\b\\E", "'", "#x", " ", "\t"]


def moment(day, micro=0):
    return datetime(2025, 3, day, 12, 30, 15, micro)


@pytest.fixture()
def delivered(spark):
    rows = [
        (i, a, b, "Audio", 1, 0.1 + i, "2025-03-01", "Metro", moment(1, i), moment(2, i))
        for i, (a, b) in enumerate(itertools.product(ODD, ODD))
    ]
    rows += [(1000, None, None, None, None, None, None, None, moment(1), moment(2)),
             (1001, "x", "x", "x", -(2**31), 1.7976931348623157e308, "", "x", moment(1, 999999), moment(2, 1)),
             (1002, "x", "x", "x", 0, 123456789.123456789, "", "x", moment(1), moment(2))]
    return spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)


def test_archive_keeps_every_value_and_is_read_in_parallel(spark, tmp_dir, delivered):
    path = write_archive(delivered, f"{tmp_dir}/archive")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = read_coded(spark, path, TRANSACTIONS_SCHEMA)
        assert read.rdd.getNumPartitions() > 4
        assert sorted(map(repr, read.collect())) == sorted(map(repr, delivered.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    with pytest.raises(ValueError):
        read_coded(spark, write_archive(delivered.drop("region"), f"{tmp_dir}/less"), TRANSACTIONS_SCHEMA)


def test_no_task_writes_the_whole_archive(spark, tmp_dir, delivered, monkeypatch):
    parts = []
    write = archive.write_coded
    monkeypatch.setattr(archive, "write_coded", lambda rows, folder: parts.append(rows.rdd.getNumPartitions()) or write(rows, folder))
    path = write_archive(delivered.repartition(5), f"{tmp_dir}/archive")
    assert parts == [5]
    assert [f"{tmp_dir}/archive/{name}" for name, _ in list_files(spark, f"{tmp_dir}/archive")] == [path]
    assert sorted(map(repr, read_coded(spark, path, TRANSACTIONS_SCHEMA).collect())) == sorted(map(repr, delivered.collect()))
    nothing = write_archive(delivered.limit(0), f"{tmp_dir}/nothing")
    assert read_coded(spark, nothing, TRANSACTIONS_SCHEMA).count() == 0


def rows_of(table):
    return sorted(map(repr, table.collect()))


def test_order_and_repeats_of_loads_do_not_matter(spark, tmp_dir):
    sale = lambda i, loaded, name: (i, "c1", name, "Audio", 1, 5.0, "2025-03-01", "Metro", moment(1), moment(loaded))
    old = spark.createDataFrame([sale(1, 2, "a"), sale(2, 3, "b"), sale(2, 4, "late"), sale(3, 4, "c")], TRANSACTIONS_SCHEMA)
    new = spark.createDataFrame([sale(2, 9, "again"), sale(4, 9, "d"), sale(4, 9, "d")], TRANSACTIONS_SCHEMA)
    want = rows_of(clean_sales(old.unionByName(new)))
    origins = {1: "archive", 2: "archive", 3: "archive", 4: "feed"}
    for order in (["old", "new", "old again"], ["new", "old", "new again"], ["old", "old again", "new"]):
        table = f"{tmp_dir}/{'-'.join(order).replace(' ', '_')}"
        for name in order:
            rows, origin = (old, "archive") if name.startswith("old") else (new, "feed")
            load_sales(spark, rows, table, name.replace(" ", "_"), origin)
        got = read_sales(spark, table)
        assert rows_of(got.select(*CLEAN_COLUMNS)) == want
        assert {r.transaction_id: r.origin for r in got.collect()} == origins


def test_a_stopped_load_is_passed_over_and_redone(spark, tmp_dir, delivered):
    table = f"{tmp_dir}/table"
    clean = clean_sales(delivered)
    clean.selectExpr("*", "'archive' as origin", "date'2025-03-01' as sale_date").limit(7).write.partitionBy(
        "sale_date"
    ).parquet(f"{table}/rows/load=history")  # stopped before it recorded what it replaced
    assert read_sales(spark, table) is None and finished_folders(spark, f"{tmp_dir}/nowhere") == []
    assert load_sales(spark, delivered, table, "history", "archive") == clean.count()
    assert rows_of(read_sales(spark, table).select(*CLEAN_COLUMNS)) == rows_of(clean)
    assert load_sales(spark, delivered, table, "history", "archive") == 0
