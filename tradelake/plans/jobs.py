"""Ready-made jobs over a tables folder.

Each job takes a Spark session and the folder holding the input tables
(``merchandise_feed``, ``services_feed``, ``economy_groups``,
``reporter_registry``, ``search_requests``, one Parquet table each) and
returns a DataFrame; jobs that store or materialise tables run Spark jobs
when called. They are thin compositions of the operators; the
operators themselves take and return DataFrames and can be reused on any
source.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import analysis, catalog, dimensions, facets, facts, profiling, quality, reports, search
from tradelake.plans import warehouse as warehouse_plan
from tradelake.sources import tables
from tradelake.sources.store import Store
from tradelake.sources.tables import input_files, materialize, read_feeds, read_input
from tradelake.streaming import search_stream


def _groups(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, tables.ECONOMY_GROUPS)


# Default series for the flagship lookup: all-products exports of economy 5
# to economy 12 over the whole year span.
DEFAULT_SERIES = {
    "icode": "ITS_MTV_AX",
    "rcode": "5",
    "pcode": "12",
    "procode": "TO",
    "syear": 1949,
    "eyear": 2019,
}


def trade_series(spark: SparkSession, folder: str, **series) -> DataFrame:
    """One economy's yearly trade with a partner, with share and growth."""
    p = {**DEFAULT_SERIES, **series}
    return facts.trade_series(
        _trade(spark, folder), p["icode"], p["rcode"], p["pcode"], p["procode"], p["syear"], p["eyear"]
    )


def merchandise_trade(spark: SparkSession, folder: str) -> DataFrame:
    return facts.merchandise_trade(read_feeds(spark, folder, facts.raw_slices()).merchandise)


def services_trade(spark: SparkSession, folder: str) -> DataFrame:
    return facts.services_trade(read_feeds(spark, folder, facts.raw_slices()).services)


def build_trade(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder, facts.raw_slices())
    return facts.build_trade(f.merchandise, f.services)


def project_merchandise(spark: SparkSession, folder: str) -> DataFrame:
    return facts.project_merchandise(read_feeds(spark, folder).merchandise)


def project_services(spark: SparkSession, folder: str) -> DataFrame:
    return facts.project_services(read_feeds(spark, folder).services)


def filter_service_slices(spark: SparkSession, folder: str) -> DataFrame:
    wanted = facts.raw_slices(facts.rules_for("services"))
    return facts.filter_service_slices(facts.project_services(read_feeds(spark, folder, wanted).services))


def build_indicators(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return dimensions.build_indicators(f.merchandise, f.services)


def build_products(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return dimensions.build_products(f.merchandise, f.services)


def build_economies(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return dimensions.build_economies(f.merchandise, f.services, _groups(spark, folder))


def distinct_indicators(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return dimensions.distinct_indicators(f.merchandise, f.services)


def distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return dimensions.distinct_products(f.merchandise, f.services)


def project_economy_roles(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return dimensions.project_economy_roles(f.merchandise, f.services)


def dedup_economies_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dedup_economies_by_role(project_economy_roles(spark, folder))


def merge_economy_roles(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.merge_economy_roles(dedup_economies_by_role(spark, folder))


def flag_region_group(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return dimensions.flag_region_group(f.merchandise, f.services, _groups(spark, folder))


def economy_directory(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.economy_directory(project_economy_roles(spark, folder))


def _trade(spark: SparkSession, folder: str) -> DataFrame:
    return build_trade(spark, folder)


def _codes(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder, facts.raw_slices())
    return facts.code_rows(f.merchandise, f.services)


def _dims(spark: SparkSession, folder: str):
    """(economies, indicators, products) from one pass over the feeds.

    The spellings are materialised once, so each dimension, however often
    a plan uses it, reads a few thousand stored rows instead of the feeds.
    """
    f = read_feeds(spark, folder)
    spelled = materialize(dimensions.spellings(f.merchandise, f.services))
    return dimensions.dimensions_from_spellings(spelled, _groups(spark, folder))


def partners_of(spark: SparkSession, folder: str) -> DataFrame:
    return facets.partners_of(_codes(spark, folder))


def indicators_of(spark: SparkSession, folder: str) -> DataFrame:
    return facets.indicators_of(_codes(spark, folder))


def products_of(spark: SparkSession, folder: str) -> DataFrame:
    return facets.products_of(_codes(spark, folder))


def products_of_indicator(spark: SparkSession, folder: str) -> DataFrame:
    return facets.products_of_indicator(_codes(spark, folder))


def reporters_of(spark: SparkSession, folder: str) -> DataFrame:
    return facets.reporters_of(_codes(spark, folder))


def year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return facets.year_bounds(_codes(spark, folder))


def year_options(spark: SparkSession, folder: str, start: int | None = None, end: int | None = None) -> DataFrame:
    return facets.year_options(spark, _codes(spark, folder), start, end)


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return facets.series_gaps(_codes(spark, folder))


def fact_row_count(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder, facts.raw_slices())
    return facets.fact_row_count(facts.unenriched_facts(f.merchandise, f.services))


def filter_economy_type(spark: SparkSession, folder: str) -> DataFrame:
    economies, _, _ = _dims(spark, folder)
    return facets.filter_economy_type(economies)


# Default selection of the reporter filter: ordinary economies trading with the world.
DEFAULT_REPORTER_FILTER = {"kind": 0, "partner": "0"}


def reporters_by_type(spark: SparkSession, folder: str, **selection) -> DataFrame:
    p = {**DEFAULT_REPORTER_FILTER, **selection}
    economies, _, _ = _dims(spark, folder)
    return facets.reporters_by_type(economies, _codes(spark, folder), p["kind"], p["partner"])


def lookup_labels(spark: SparkSession, folder: str) -> DataFrame:
    economies, indicators, products = _dims(spark, folder)
    return facets.lookup_labels(_codes(spark, folder), economies, indicators, products)


def list_reporters(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.list_reporters(_dims(spark, folder)[0])


def list_partners(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.list_partners(_dims(spark, folder)[0])


def list_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.list_products(_dims(spark, folder)[2])


def catalog_economies(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_economies(_dims(spark, folder)[0])


def catalog_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_indicators(_dims(spark, folder)[1])


def catalog_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_products(_dims(spark, folder)[2])


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, tables.SEARCH_REQUESTS)


def tokenize_requests(spark: SparkSession, folder: str) -> DataFrame:
    return search.tokenize_requests(_requests(spark, folder))


def match_economy(spark: SparkSession, folder: str) -> DataFrame:
    economies, _, _ = _dims(spark, folder)
    return search.match_economy(tokenize_requests(spark, folder), economies)


def match_indicator(spark: SparkSession, folder: str) -> DataFrame:
    _, indicators, _ = _dims(spark, folder)
    return search.match_indicator(tokenize_requests(spark, folder), indicators)


def match_product(spark: SparkSession, folder: str) -> DataFrame:
    _, _, products = _dims(spark, folder)
    return search.match_product(tokenize_requests(spark, folder), products)


def _resolved(spark: SparkSession, folder: str, dims=None) -> DataFrame:
    economies, indicators, products = dims or _dims(spark, folder)
    return search.resolve_requests(_requests(spark, folder), economies, indicators, products)


def resolve_requests(spark: SparkSession, folder: str) -> DataFrame:
    return search.resolved_slots(_resolved(spark, folder))


def request_year_range(spark: SparkSession, folder: str) -> DataFrame:
    return search.request_year_range(_resolved(spark, folder))


def complete_requests(spark: SparkSession, folder: str) -> DataFrame:
    dims = _dims(spark, folder)
    return search.complete_requests(_resolved(spark, folder, dims), *dims)


def unmatched_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """What users type that the search doesn't know, to decide which names or codes to add."""
    return search.unmatched_terms(_requests(spark, folder), *_dims(spark, folder))


def search_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every search; only facts of the series asked for are built."""
    completed = search.complete_batch(_requests(spark, folder), *_dims(spark, folder))
    f = read_feeds(spark, folder, facts.raw_slices())
    return search.answer_batch(completed, facts.build_trade(f.merchandise, f.services, series=search.series_asked_for(completed)))


def search_batch_json(spark: SparkSession, folder: str) -> DataFrame:
    return search.as_json(search_batch(spark, folder))


def warehouse(spark: SparkSession, folder: str) -> quality.Warehouse:
    """The four warehouse tables as built from the feeds (not stored)."""
    f = read_feeds(spark, folder)
    return warehouse_plan.build_warehouse(f.merchandise, f.services, _groups(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(warehouse(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(warehouse(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(warehouse(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_domains(warehouse(spark, folder))


def cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return profiling.cardinality_profile(f.merchandise, f.services)


def approx_cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return profiling.approx_cardinality_profile(f.merchandise, f.services)


def iso_code_domain(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return profiling.iso_code_domain(f.merchandise, f.services)


def bilateral_total_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.bilateral_total_pairs(read_feeds(spark, folder, F.col("ProductCode") == "TO").merchandise)


def economy_code_count(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return profiling.economy_code_count(f.merchandise, f.services)


def partners_never_reporting(spark: SparkSession, folder: str, icode: str = "ITS_MTV_AX") -> DataFrame:
    return profiling.partners_never_reporting(read_feeds(spark, folder, F.col("IndicatorCode") == icode).merchandise, icode)


def service_only_reporters(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return profiling.service_only_reporters(f.merchandise, f.services)


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, tables.REPORTER_REGISTRY)


def unknown_reporter_codes(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.unknown_reporter_codes(read_feeds(spark, folder).services, _registry(spark, folder))


def feed_reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    as_read = (read_input(spark, folder, tables.MERCHANDISE_FEED), read_input(spark, folder, tables.SERVICES_FEED))
    return profiling.feed_reconciliation_report(f.merchandise, f.services, _registry(spark, folder), as_read)


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return profiling.normalize_codes(f.merchandise, f.services)


def parse_values(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.parse_values(
        read_input(spark, folder, tables.MERCHANDISE_FEED), read_input(spark, folder, tables.SERVICES_FEED)
    )


# A value under study: a negative figure, as found among the dirty values.
DEFAULT_OUTLIER_VALUE = -5


def find_value_outliers(spark: SparkSession, folder: str, value: int = DEFAULT_OUTLIER_VALUE) -> DataFrame:
    f = read_feeds(spark, folder)
    return profiling.find_value_outliers(f.merchandise, f.services, value)


def retype_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.retype_columns(read_feeds(spark, folder).merchandise)


def scan_merchandise(spark: SparkSession, folder: str) -> DataFrame:
    return read_feeds(spark, folder).merchandise


def scan_services(spark: SparkSession, folder: str) -> DataFrame:
    return read_feeds(spark, folder).services


def _target(spark: SparkSession, name: str) -> str:
    """The store a job writes to, below the shared checkpoint folder."""
    return f"{tables.shared_dir(spark)}/tradelake/{name}"


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load if every check passes; the violations found (empty when written)."""
    f = read_feeds(spark, folder)
    result = warehouse_plan.load_warehouse(
        spark, f.merchandise, f.services, _groups(spark, folder), _target(spark, "warehouse")
    )
    return result.violations


def load_warehouse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    loaded, _ = warehouse_plan.load_warehouse_quarantine(
        spark, f.merchandise, f.services, _groups(spark, folder), _target(spark, "warehouse_quarantine")
    )
    return loaded


def search_stored_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse, then answer every search from its stored tables alone; a single year means from that year on."""
    f = read_feeds(spark, folder)
    target = _target(spark, "warehouse_search")
    trade, version = warehouse_plan.load_warehouse_quarantine(spark, f.merchandise, f.services, _groups(spark, folder), target)
    dims = (warehouse_plan.scan_table(spark, target, name, version) for name in ("economies", "indicators", "products"))
    return search.search_batch(_requests(spark, folder), trade, *dims, open_ended=True)


def filter_screen_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse, then look up what the filter screen offers for every selection that users made."""
    f = read_feeds(spark, folder)
    target = _target(spark, "warehouse_choices")
    _, version = warehouse_plan.load_warehouse_quarantine(spark, f.merchandise, f.services, _groups(spark, folder), target)
    return warehouse_plan.filter_choices(spark, target, _requests(spark, folder), version)


def _accepted_facts(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    """The facts that a load with quarantine stores, or those of one feed; the other feed isn't read then."""
    rules = facts.rules_for(feed) if feed else facts.SLICE_RULES
    f = read_feeds(spark, folder, facts.raw_slices(rules))
    return warehouse_plan.accepted(warehouse_plan.checked_facts(f.merchandise, f.services, rules))


def _merchandise_rows(spark: SparkSession, folder: str) -> int:
    """How many rows the merchandise facts come from; reads the columns that tell series rows alone."""
    return read_feeds(spark, folder, facts.raw_slices(facts.rules_for("merchandise"))).merchandise.count()


def economy_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.economy_profile(_accepted_facts(spark, folder, "merchandise"), _dims(spark, folder)[0])


def mirror_trade(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mirror_trade(_accepted_facts(spark, folder, "merchandise"), _dims(spark, folder)[0], _merchandise_rows(spark, folder))


def services_long_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.services_long_series(_accepted_facts(spark, folder, "services"))


def comparative_advantage(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.comparative_advantage(_accepted_facts(spark, folder, "merchandise"), _dims(spark, folder)[0])


def supply_dependence(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.supply_dependence(_accepted_facts(spark, folder, "merchandise"), _dims(spark, folder)[0], _merchandise_rows(spark, folder))


def trade_centrality(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.trade_centrality(_accepted_facts(spark, folder, "merchandise"), _dims(spark, folder)[0])


def trend_growth(spark: SparkSession, folder: str, syear: int = 1949, eyear: int = 2019) -> DataFrame:
    return analysis.trend_growth(_accepted_facts(spark, folder), syear, eyear)


def find_suspect_values(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return analysis.suspect_values(_accepted_facts(spark, folder), k)


def write_clustered_trade(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_plan.write_clustered_trade(spark, _trade(spark, folder), _target(spark, "clustered_trade"))


# Default series of the lookup served from the store.
DEFAULT_STORED_SERIES = {**DEFAULT_SERIES, "rcode": "19", "pcode": "5", "procode": "MA"}


def trade_series_from_store(spark: SparkSession, folder: str, **series) -> DataFrame:
    """Store the fact table laid out for lookups, then answer one series from it alone."""
    p = {**DEFAULT_STORED_SERIES, **series}
    return facts.trade_series(write_clustered_trade(spark, folder), **p)


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    economies, _, _ = _dims(spark, folder)
    return warehouse_plan.store_and_scan_economies(spark, economies, _target(spark, "economies"))


def facet_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_plan.facet_refresh(spark, _codes(spark, folder), _target(spark, "facets"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_plan.write_quality_report(spark, warehouse(spark, folder), _target(spark, "quality"))


def stream_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the search log as a stream; the results table once it is drained.

    A call after a stop goes on where the last one ended, and files added to
    the log are answered on top. Where a file that was read has changed or
    gone, or the feeds behind the facts have changed, all is answered afresh.
    """
    log_file = tables.table_path(folder, tables.SEARCH_REQUESTS)
    inputs = [input_files(spark, folder, name) for name in (tables.MERCHANDISE_FEED, tables.SERVICES_FEED, tables.ECONOMY_GROUPS)]
    feeds = hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
    target = _target(spark, f"stream_facts/{feeds}")
    if Store(spark, target).latest() is None:
        f = read_feeds(spark, folder)
        warehouse_plan.store_as_built(spark, f.merchandise, f.services, _groups(spark, folder), target)

    files = ["|".join(map(str, file)) for file in input_files(spark, folder, tables.SEARCH_REQUESTS)]
    runs = Store(spark, _target(spark, f"stream_runs/{hashlib.sha256(log_file.encode()).hexdigest()[:16]}"))
    last = runs.read("run").first() if runs.latest() else None
    goes_on = last and last.feeds == feeds and set(last.files) <= set(files)
    run = last.run if goes_on else uuid4().hex
    if not goes_on or last.files != files:
        runs.publish({"run": spark.createDataFrame([(run, feeds, files)], "run string, feeds string, files array<string>").coalesce(1)})

    # A file stream source watches a folder or a glob; this glob names the
    # one log file, and new files of the same name pattern join the stream.
    requests_path = log_file[: -len(".parquet") - 1] + "[s].parquet"
    base = _target(spark, f"search_stream/{run}")
    schema = spark.read.parquet(log_file).schema
    query = search_stream.start_store_stream(
        spark, requests_path, schema, target, results_path=f"{base}/results", checkpoint_path=f"{base}/checkpoint"
    )
    query.awaitTermination()
    return search_stream.read_results(spark, f"{base}/results")
