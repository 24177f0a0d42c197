"""CSV files with quoted line breaks, cut into small splits. All texts are made up."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest

from compare import diff, spark_rows
from tradelake.plans import warehouse
from tradelake.sources import feeds
from tradelake.sources.tables import ECONOMY_GROUPS, MERCHANDISE_FEED, SERVICES_FEED, read_input


@pytest.fixture
def small_splits(spark):
    sizes = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1000"}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    yield
    for key in sizes:
        spark.conf.unset(key)


def write_csv(folder, name, rows, header=("id", "note", "last,column"), end="\n"):
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator=end).writerows([header, *rows])


def test_load_from_csv_equals_the_load_from_tables(spark, odd_folder, small_splits):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in (MERCHANDISE_FEED, SERVICES_FEED):
        feed = read_input(spark, odd_folder, name)
        feed.limit(3000).coalesce(1).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{base}/{name}")
    groups = read_input(spark, odd_folder, ECONOMY_GROUPS)
    got, _ = warehouse.load_warehouse_csv(spark, f"{base}/{MERCHANDISE_FEED}", f"{base}/{SERVICES_FEED}", groups, f"{base}/csv", multiline=True)
    raw = (feeds.select_raw(read_input(spark, odd_folder, n).limit(3000)) for n in (MERCHANDISE_FEED, SERVICES_FEED))
    want, _ = warehouse.load_warehouse_quarantine(spark, *raw, groups, f"{base}/tables")
    assert got.count() > 500 and not diff(spark_rows(got), spark_rows(want))
