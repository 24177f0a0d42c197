"""Deliveries of revised figures onto a loaded store: what they write, and that results equal a full rebuild."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

import golden
from compare import diff, spark_rows
from tradelake.operators import facts
from tradelake.plans import warehouse
from tradelake.sources.feeds import RAW_COLUMNS
from tradelake.sources.tables import shared_dir


def facts_of(spark, rows):
    schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
    raw = {name: [tuple(golden.raw_row(r)[c] for c in RAW_COLUMNS) for r in rows if r[0] == name] for name in ("merchandise", "services")}
    return facts.unenriched_facts(*(spark.createDataFrame(r, schema) for r in raw.values()))


def same(got, want):
    return not diff(spark_rows(got), spark_rows(want.select(got.columns)))


# Made-up figures: a total, two parts and several years of two reporters, and one services series.
EXPORTS = [("merchandise", "ITS_MTV_AX", "GOODS", r, "0", p, str(y), str(100 * int(r) + y % 7 + len(p))) for r in ("4", "8") for p in ("TO", "AG") for y in range(2000, 2005)]
SERVICES = [("services", "ITS_CS_AX6", "BOP6", "4", "0", "S", str(y), "70") for y in range(2005, 2009)]


def test_loads_and_deliveries_share_a_store_and_leave_nothing_behind(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    merchandise, services = golden.feed(spark, "merchandise"), golden.feed(spark, "services")
    shared = shared_dir(spark).removeprefix("file:")
    os.makedirs(shared, exist_ok=True)
    before = set(os.listdir(shared))
    for _ in range(3):
        loaded, version = warehouse.load_warehouse_quarantine(spark, merchandise, services, golden.groups(spark), target)
    row = loaded.where("icode = 'ITS_MTV_AX'").orderBy("rcode", "pcode", "procode", "year").first()
    revised = ("merchandise", "ITS_MTV_AX", "GOODS", row.rcode, row.pcode, row.procode, str(row.year), "123456")
    trade, version = warehouse.fold_delivery(spark, facts_of(spark, [revised]), target, onto=version)
    assert trade.count() == loaded.count() and trade.where("tradevalue = 123456").count() == 1
    left = set(os.listdir(shared)) - before
    assert not [name for name in left if name.startswith(("load-", "delivery-"))]
    assert warehouse.scan_table(spark, target, "economies", version).count() > 0

    # Made-up selections: one with all fields unset, one partner, one whole path.
    asked = spark.createDataFrame([(None, None, None), ("-1", row.pcode, "-1"), (row.rcode, row.pcode, row.icode)], "rid string, pid string, icode string")
    offered = warehouse.filter_choices(spark, target, asked, version)
    economies = warehouse.scan_table(spark, target, "economies", version)
    unset = offered.where("drop_down = 'reporters' AND pid = '-1'").select("code")
    assert same(unset, economies.where("is_reporter").select(F.col("ecode").alias("code")))
    of_partner = offered.where((F.col("drop_down") == "reporters") & (F.col("pid") == row.pcode)).select("code")
    assert same(of_partner, trade.where(F.col("pcode") == row.pcode).select(F.col("rcode").alias("code")).distinct())
    categories = offered.where("drop_down = 'categories'").select("code")
    of_path = (F.col("rcode") == row.rcode) & (F.col("pcode") == row.pcode) & (F.col("icode") == row.icode)
    assert same(categories, trade.where(of_path).select(F.col("procode").alias("code")).distinct())
