"""Physical plans: no Python in the hot path, one shuffle for both measures,
filters reaching the Parquet scan."""

from __future__ import annotations

import re

from tradelake.operators import facts, quality
from tradelake.plans import jobs, warehouse
from tradelake.sources.tables import TRADE_SCHEMA, materialize, read_feeds


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_shuffles_once_for_both_windows(spark, small_folder):
    plan = plan_text(jobs.build_trade(spark, small_folder))
    window_exchanges = re.findall(r"Exchange hashpartitioning\(icode#\d+, rcode#\d+, pcode#\d+", plan)
    assert len(window_exchanges) == 1, plan
    assert plan.count("Window ") >= 2 or plan.count("Window [") >= 2


def test_no_python_evaluation_in_any_query(spark, small_folder):
    for name in ("build_trade", "search_batch", "build_economies", "check_unique", "parse_values"):
        plan = plan_text(getattr(jobs, name)(spark, small_folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_series_lookup_prunes_the_stored_layout(spark, small_folder, scratch_dir):
    trade = jobs.build_trade(spark, small_folder)
    stored = warehouse.write_clustered_trade(spark, trade, f"{scratch_dir}/plans_store")
    lookup = facts.trade_series(stored, "ITS_MTV_AX", "5", "12", "TO", 1949, 2019)
    text = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(icode" in text and "ITS_MTV_AX" in text
    assert "PushedFilters: [IsNotNull(rcode), IsNotNull(pcode)" in text or "EqualTo(rcode,5)" in text
    assert [f.name for f in stored.schema.fields] == [f.name for f in TRADE_SCHEMA.fields]


def test_raw_filters_reach_the_scan(spark, small_folder):
    plan = plan_text(jobs.build_trade(spark, small_folder))
    pushed = re.findall(r"PushedFilters: \[(.*?), ReadSchema", plan)
    assert len(pushed) == 2 and all("IndicatorCode" in p for p in pushed), plan


def test_facts_are_shuffled_once(spark, small_folder):
    plan = plan_text(jobs.build_trade(spark, small_folder))
    assert len(re.findall(r"Exchange \w+", plan)) == 1, plan


def test_tasks_of_facts_follow_the_number_of_rows(spark, small_folder, monkeypatch):
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 500)
    f = read_feeds(spark, small_folder, facts.raw_slices())
    rows = f.merchandise.count() + facts.slice_rows(f.services, facts.rules_for("services")).count()
    assert facts.build_trade(f.merchandise, f.services).rdd.getNumPartitions() == -(-rows // 500) > 8


def test_facts_of_some_series_are_those_of_the_whole_table(spark, small_folder):
    f = read_feeds(spark, small_folder, facts.raw_slices())
    key = ["icode", "rcode", "pcode", "procode"]
    whole = materialize(facts.build_trade(f.merchandise, f.services))
    series = materialize(whole.select(*key).distinct().where("pmod(hash(icode, rcode, pcode, procode), 50) = 0"))
    some = materialize(facts.build_trade(f.merchandise, f.services, series=series))
    assert 0 < 4 * some.count() < whole.count()
    got, want = (df.join(series, key, "left_semi") for df in (some, whole))
    assert want.count() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_keys_of_stored_facts_are_checked_in_tasks_of_equal_rows(spark, small_folder, monkeypatch):
    monkeypatch.setattr(facts, "NARROW_ROWS_PER_TASK", 500)
    w = jobs.warehouse(spark, small_folder)
    trade = materialize(w.trade)
    stored = quality.Warehouse(w.indicators, w.products, w.economies, trade)
    keys = [k for k in quality.UNIQUE_KEYS if k[0] == "trade"]
    checked = quality.check_unique(stored, keys, stored=True)
    assert checked.rdd.getNumPartitions() == -(-trade.count() // 500) > 8
    assert sorted(checked.collect()) == sorted(quality.check_unique(stored, keys).collect())


def test_feeds_are_read_in_small_tasks_unless_told_otherwise(spark, small_folder):
    size = "spark.sql.files.maxPartitionBytes"
    session = spark.newSession()
    assert session.conf.get(size) == "134217728b"
    read_feeds(session, small_folder)
    assert session.conf.get(size) == "8388608b"
    session.conf.set(size, "64m")
    read_feeds(session, small_folder)
    assert session.conf.get(size) == "64m"


def test_tasks_of_groupings_follow_the_number_of_rows(spark, small_folder, monkeypatch):
    monkeypatch.setattr(facts, "NARROW_ROWS_PER_TASK", 300)
    rows = read_feeds(spark, small_folder, facts.raw_slices()).merchandise.count()
    for job in (jobs.mirror_trade, jobs.supply_dependence):
        assert job(spark, small_folder).rdd.getNumPartitions() == -(-rows // 300) > 8, job


def test_year_bounds_shuffle_one_row_per_task(spark, small_folder):
    plan = plan_text(jobs.year_bounds(spark, small_folder))
    assert re.findall(r"Exchange (\w+)", plan) == ["SinglePartition"], plan


def test_quarantine_windows_share_one_shuffle(spark, small_folder):
    from pyspark.sql import functions as F

    from tradelake.plans.warehouse import quarantine_facts
    from tradelake.sources.tables import materialize, read_feeds

    f = read_feeds(spark, small_folder)
    tagged = materialize(quarantine_facts(facts.unenriched_facts(f.merchandise, f.services)))
    kept = facts.prepartition_series(tagged.where(F.col("reason").isNull()).drop("reason"))
    plan = plan_text(facts.enrich(kept))
    assert plan.count("Exchange") == 1, plan


def test_profile_filters_reach_the_scan(spark, small_folder):
    for job, column in ((jobs.filter_service_slices, "IndicatorCode"), (jobs.partners_never_reporting, "IndicatorCode"), (jobs.bilateral_total_pairs, "ProductCode")):
        pushed = re.findall(r"PushedFilters: \[(.*?), ReadSchema", plan_text(job(spark, small_folder)))
        assert len(pushed) == 1 and column in pushed[0], job


def test_reports_read_the_feed_they_need(spark, small_folder):
    plan = plan_text(jobs.services_long_series(spark, small_folder))
    assert "services_feed" in plan and "merchandise_feed" not in plan
    plan = plan_text(jobs.mirror_trade(spark, small_folder))
    assert "merchandise_feed" in plan and "services_feed" not in plan
