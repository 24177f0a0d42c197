"""Estimated profiles against exact ones, and display order."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradelake.operators import catalog, profiling
from tradelake.plans import jobs, warehouse
from tradelake.sources.tables import read_feeds


def test_estimates_within_five_percent(spark, small_folder):
    exact = {r["feed"]: r for r in jobs.cardinality_profile(spark, small_folder).collect()}
    approx = {r["feed"]: r for r in jobs.approx_cardinality_profile(spark, small_folder).collect()}
    assert set(exact) == set(approx) == {"merchandise", "services"}
    for feed, row in exact.items():
        for col in ("reporter_codes", "reporter_names", "reporter_isos", "partner_codes", "product_tuples"):
            assert abs(approx[feed][col] - row[col]) <= 0.05 * row[col], (feed, col)


def test_profile_of_all_deliveries_comes_from_their_sketches(spark, small_folder, scratch_dir):
    feeds = read_feeds(spark, small_folder)
    early = F.col("Year") < "2000"
    for where in (early, ~early, early):
        got = warehouse.add_profile(spark, feeds.merchandise.where(where), feeds.services.where(where), f"{scratch_dir}/profile")
    exact = {r["feed"]: r for r in jobs.cardinality_profile(spark, small_folder).collect()}
    for row in got.collect():
        for column in profiling.PROFILED:
            assert abs(row[column] - exact[row["feed"]][column]) <= 0.02 * exact[row["feed"]][column], column


def test_positions_follow_display_order_across_partitions(spark):
    # Made-up names differing in case and accents, spread over several partitions.
    names = ["beta", "Alpha", "alpha", "Émile", "emile", None, "Zed", "zed", "ÿ", "a"]
    df = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "ecode string, ename string")
    df = df.repartition(4)
    order = [*catalog.display_order("ename"), F.col("ecode").asc_nulls_first()]
    got = [(r["pos"], r["ename"]) for r in catalog.with_positions(df, order).collect()]
    assert [p for p, _ in got] == list(range(1, len(names) + 1))
    ordered = sorted(
        names, key=lambda n: (n is not None, (n or "").lower(), n or "")
    )
    assert [n for _, n in got] == ordered


def test_list_reporters_order(spark, small_folder):
    rows = jobs.list_reporters(spark, small_folder).collect()
    keys = [((r["ename"] or "").lower(), r["ename"] or "", r["ecode"]) for r in rows]
    assert keys == sorted(keys)
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
