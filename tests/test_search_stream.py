"""The search stream over a store: newest facts, replays, grown logs and changed feeds. All searches are made up."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import functions as F

import golden
from compare import diff, spark_rows
from tradelake.operators import facts
from tradelake.plans import jobs, warehouse
from tradelake.sources.tables import ECONOMY_GROUPS, MERCHANDISE_FEED, SEARCH_REQUESTS, SERVICES_FEED

SEARCH = "request_id bigint, text string, rid string, pid string, icode string, procode string, syear string, eyear string"
ASKED = "ALP;World;ITS_MTV_AX;TO;2000;2001"


def searches(spark, *ids, text=ASKED):
    return spark.createDataFrame([(i, text, *["-1"] * 6) for i in ids], SEARCH)


def values(answers):
    return {r.request_id: [y.tradevalue for y in r.rows] for r in answers.collect()}


def test_the_job_answers_grown_logs_and_follows_changed_feeds(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = lambda name: os.path.join(folder, f"{name}.parquet")
    merchandise = golden.feed(spark, "merchandise")
    merchandise.write.parquet(path(MERCHANDISE_FEED))
    golden.feed(spark, "services").write.parquet(path(SERVICES_FEED))
    golden.groups(spark).write.parquet(path(ECONOMY_GROUPS))
    searches(spark, 1, 2).coalesce(1).write.parquet(path(SEARCH_REQUESTS))
    answers = jobs.stream_search_requests(spark, folder)
    assert values(answers) == {1: [800, 857], 2: [800, 857]}
    assert not diff(spark_rows(answers), spark_rows(jobs.search_batch(spark, folder)))
    searches(spark, 3).coalesce(1).write.mode("append").parquet(path(SEARCH_REQUESTS))
    assert set(values(jobs.stream_search_requests(spark, folder))) == {1, 2, 3}
    # A log rewritten in place, as an export job would.
    searches(spark, 5, 6, 7, 8).coalesce(1).write.mode("overwrite").parquet(path(SEARCH_REQUESTS))
    assert set(values(jobs.stream_search_requests(spark, folder))) == {5, 6, 7, 8}
    changed = merchandise.withColumn("Value", F.replace("Value", F.lit("857.9"), F.lit("900")))
    changed.write.parquet(f"{folder}/new")
    spark.read.parquet(f"{folder}/new").write.mode("overwrite").parquet(path(MERCHANDISE_FEED))
    assert values(jobs.stream_search_requests(spark, folder))[5] == [800, 900]
