"""End-to-end loads of the warehouse and the stored lookup tables.

A load builds the four tables from the raw feeds, checks them and replaces
the stored set as one version (see ``tradelake.sources.store``). What the checks
and the write both need is computed once into a folder of the load's own in
the cluster's shared folder, so the feeds are scanned only once and a lost
executor is recovered from there; the load removes it after its commit.

All loads and deliveries keep the same store. Its fact table is cut into
parts by indicator and by pair of economies. A delivery of revised figures
writes the parts that it touches and shares all others with the version
before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.operators import dimensions, facets, facts, profiling, quality, search
from tradelake.sources.feeds import scan_text_feed
from tradelake.sources.scratch import Scratch
from tradelake.sources.store import Store, part_of, write_clustered, write_parts
from tradelake.sources.tables import ECONOMIES_SCHEMA, SCHEMAS, TRADE_SCHEMA, materialize

REJECT_MISSING_VALUE = "missing_value"
REJECT_CONFLICT = "conflict"

FACT_KEY = ("icode", "rcode", "pcode", "procode", "year")
# A stored fact also keeps the classification that its share refers to.
STORED_TRADE_SCHEMA = T.StructType([*TRADE_SCHEMA.fields, T.StructField("slice_class", T.StringType())])
# Rows of a part on average: what a delivery writes again for one changed fact.
ROWS_PER_PART = 1 << 19

# Fact columns that must hold a value for a row to be loaded.
LOAD_REQUIRED = ("icode", "rcode", "pcode", "procode", "year", "frequency", "unitcode", "unit", "tradevalue")


def build_dimensions(merchandise: DataFrame, services: DataFrame, groups: DataFrame, store_once=materialize):
    """(economies, indicators, products) from one stored pass over the feeds."""
    return dimensions.dimensions_from_spellings(store_once(dimensions.spellings(merchandise, services)), groups)


def build_warehouse(merchandise: DataFrame, services: DataFrame, groups: DataFrame) -> quality.Warehouse:
    """The four tables as built, not yet stored or checked."""
    economies, indicators, products = build_dimensions(merchandise, services, groups)
    return quality.Warehouse(
        indicators=indicators,
        products=products,
        economies=economies,
        trade=facts.build_trade(merchandise, services),
    )


def _materialized(w: quality.Warehouse) -> quality.Warehouse:
    return quality.Warehouse(*(materialize(w.table(n)) for n in ("indicators", "products", "economies", "trade")))


@dataclass(frozen=True)
class LoadResult:
    violations: DataFrame
    version: str | None


def load_warehouse(
    spark: SparkSession, merchandise: DataFrame, services: DataFrame, groups: DataFrame, target: str
) -> LoadResult:
    """Build, check and, only if every check passes, store the warehouse.

    Checks: unique keys, required values and references. The violations
    (at most one row per check, table and column) are returned; when there
    are none the four tables are written as one new version of ``target``,
    the facts clustered for series lookups.
    """
    scratch = Scratch(spark, "load")
    dims = build_dimensions(merchandise, services, groups, lambda df: scratch.store(df, "spellings"))
    economies, indicators, products = (scratch.store(df, name) for df, name in zip(dims, ("economies", "indicators", "products")))
    trade = scratch.store(facts.enrich(facts.unenriched_facts(merchandise, services), keep=("slice_class",)), "trade")
    w = quality.Warehouse(indicators=indicators, products=products, economies=economies, trade=trade.drop("slice_class"))
    violations = materialize(quality.load_checks(w))
    version = None
    if violations.isEmpty():
        version = publish_whole(Store(spark, target), trade, {name: w.table(name) for name in SCHEMAS if name != "trade"})
    scratch.drop()
    return LoadResult(violations, version)


def publish_whole(store: Store, trade: DataFrame, others: dict[str, DataFrame]) -> str:
    """Store all facts in new parts, what can be chosen from them, and the other tables; ``trade`` is a stored table."""
    buckets = -(-trade.count() // (ROWS_PER_PART * len({r.icode for r in facts.SLICE_RULES}))) or 1
    tables = {**others, "trade": trade, "choices": facets.count_choices(trade)}
    return store.publish(tables, writers={"trade": write_parts(buckets)}, buckets=buckets)


def store_as_built(spark: SparkSession, merchandise: DataFrame, services: DataFrame, groups: DataFrame, target: str) -> str:
    """Store the four tables without checking them; returns the version."""
    scratch = Scratch(spark, "build")
    dims = build_dimensions(merchandise, services, groups, lambda df: scratch.store(df, "spellings"))
    trade = scratch.store(facts.enrich(facts.unenriched_facts(merchandise, services), keep=("slice_class",)), "trade")
    version = publish_whole(Store(spark, target), trade, dict(zip(("economies", "indicators", "products"), dims)))
    scratch.drop()
    return version


def quarantine_facts(facts_df: DataFrame) -> DataFrame:
    """Tag each distinct fact row with a rejection reason, or NULL to load it.

    ``missing_value``: a key column, frequency, unit code, unit or value is
    NULL. ``conflict``: otherwise, its key (icode, rcode, pcode, procode,
    year) is held by several distinct rows; every row of that key goes.
    """
    per_key = Window.partitionBy(*FACT_KEY)
    missing = None
    for c in LOAD_REQUIRED:
        cond = F.col(c).isNull()
        missing = cond if missing is None else missing | cond
    n_rows = F.count(F.lit(1)).over(per_key)
    reason = F.when(missing, F.lit(REJECT_MISSING_VALUE)).when(n_rows > 1, F.lit(REJECT_CONFLICT))
    return facts_df.withColumn("reason", reason)


def checked_facts(merchandise: DataFrame, services: DataFrame, rules=facts.SLICE_RULES) -> DataFrame:
    """All facts with their measures and, in ``reason``, why a row is not to be loaded.

    Growth and share are computed over the rows to be loaded only, so a
    rejected row is never anyone's previous year or total. Tagging and
    measuring share one shuffle.
    """
    tagged = quarantine_facts(facts.unenriched_facts(merchandise, services, rules))
    return facts.enrich(tagged, keep=("slice_class", "reason"), counts=F.col("reason").isNull())


def accepted(checked: DataFrame) -> DataFrame:
    """The rows of ``checked_facts`` that a load stores."""
    return checked.where("reason IS NULL").drop("reason", "slice_class")


def load_warehouse_quarantine(
    spark: SparkSession, merchandise: DataFrame, services: DataFrame, groups: DataFrame, target: str
) -> tuple[DataFrame, str]:
    """Load every fact that passes, setting the rest aside with a reason.

    Returns the stored trade table as read back, and the version written.
    """
    scratch = Scratch(spark, "load")
    checked = scratch.store(checked_facts(merchandise, services), "facts")
    economies, indicators, products = build_dimensions(merchandise, services, groups, lambda df: scratch.store(df, "spellings"))
    store = Store(spark, target)
    rejected = checked.where("reason IS NOT NULL").select(*facts.FACT_BASE_COLUMNS, "reason")
    others = {"indicators": indicators, "products": products, "economies": economies, "quarantine": rejected}
    version = publish_whole(store, checked.where("reason IS NULL").drop("reason"), others)
    scratch.drop()
    return store.read("trade", TRADE_SCHEMA, version), version


def load_warehouse_csv(
    spark: SparkSession, merchandise_path: str, services_path: str, groups: DataFrame, target: str, *, multiline: bool, encoding: str = "UTF-8"
) -> tuple[DataFrame, str]:
    """``load_warehouse_quarantine`` from the two feeds as delivered, in CSV files.

    Each location is a file or a folder of files; see ``scan_text_feed``.
    """
    # Parsed once: the load reads the feeds several times.
    scratch, paths = Scratch(spark, "csv"), {"merchandise": merchandise_path, "services": services_path}
    parsed = (scratch.store(scan_text_feed(spark, path, multiline=multiline, encoding=encoding), name) for name, path in paths.items())
    loaded = load_warehouse_quarantine(spark, *parsed, groups, target)
    scratch.drop()
    return loaded


def fold_delivery(
    spark: SparkSession, delivered: DataFrame, target: str, onto: str | None, withdrawn: DataFrame | None = None, others: dict[str, DataFrame] | None = None
) -> tuple[DataFrame, str]:
    """Store a delivery of facts (``facts.unenriched_facts``) on top of an earlier version, that of a load or of a delivery.

    An accepted row replaces the stored row of its key or is added; a rejected
    row changes nothing but joins the quarantine. Stored facts whose keys are
    in ``withdrawn`` go, unless the delivery has them. ``onto`` is the version
    to revise, None for the first delivery. ``others`` are further tables to
    store or replace.

    Only parts of the fact table that hold a delivered or withdrawn key are
    read and written; in them, growth and share are measured again for the
    flows (indicator, reporter, partner) that changed. The lists of choices
    are revised by the difference. A version is visible only once it is
    complete, so a stopped run is simply repeated, and a delivery applied
    twice changes nothing.
    """
    base, flow = [*facts.FACT_BASE_COLUMNS, "slice_class"], ["icode", "rcode", "pcode"]
    scratch, store = Scratch(spark, "delivery"), Store(spark, target)
    tagged = scratch.store(quarantine_facts(delivered).select(*base, "reason"), "delivered")
    accepted = tagged.where("reason IS NULL").select(*base)
    rejected = tagged.where("reason IS NOT NULL").select(*facts.FACT_BASE_COLUMNS, "reason").distinct()

    def measure(rows: DataFrame, at_most: int) -> DataFrame:
        return facts.enrich(facts.with_slice_attributes(facts.prepartition_series(rows, at_most)), keep=("slice_class",))

    if onto is None:
        version = publish_whole(store, scratch.store(measure(accepted, tagged.count()), "trade"), {**(others or {}), "quarantine": rejected})
    else:
        earlier = store.commit(onto)
        keys = accepted.select(*FACT_KEY)
        if withdrawn is not None:
            keys = keys.unionByName(withdrawn.select(*FACT_KEY))
        keys = scratch.store(keys.distinct(), "keys")
        touched = {f"part={row.part}" for row in keys.select(part_of(earlier.buckets).alias("part")).distinct().collect()}
        is_touched = lambda folder: folder.rsplit("/", 1)[1] in touched
        before = store.read_folders([*filter(is_touched, earlier.folders["trade"])], STORED_TRADE_SCHEMA)
        kept = before.join(keys, [*FACT_KEY], "left_anti")
        flows = keys.select(*flow).distinct()
        changed = measure(kept.join(flows, flow, "left_semi").select(*base).unionByName(accepted), before.count() + tagged.count())
        after = scratch.store(kept.join(flows, flow, "left_anti").select(*STORED_TRADE_SCHEMA.names).unionByName(changed), "trade")
        set_aside = earlier.folders.get("quarantine", [])
        tables = {
            **(others or {}),
            "trade": after,
            "quarantine": rejected.subtract(store.read_folders(set_aside, rejected.schema)),
            "choices": facets.revise_choices(store.read("choices", version=onto), before, after),
        }
        shared = {name: folders for name, folders in earlier.folders.items() if name not in tables}
        shared |= {"trade": [f for f in earlier.folders["trade"] if not is_touched(f)], "quarantine": set_aside}
        version = store.publish(tables, {"trade": write_parts(earlier.buckets)}, shared, earlier.buckets)
    scratch.drop()
    return store.read("trade", TRADE_SCHEMA, version), version


def changed_facts(spark: SparkSession, target: str, old: str, new: str) -> DataFrame:
    """Facts of version ``new`` that ``old`` lacks or gives another value, growth or share.

    Parts that both versions share are not read.
    """
    store, measures = Store(spark, target), ("tradevalue", "growthrate", "percentage")
    folders = [store.commit(v).folders["trade"] for v in (old, new)]
    both = set(folders[0]) & set(folders[1])
    before, after = (store.read_folders([f for f in of if f not in both], TRADE_SCHEMA) for of in folders)
    renamed = lambda df, prefix: df.select(*FACT_KEY, F.struct(*measures).alias(prefix))
    pairs = renamed(after, "new").join(renamed(before, "old"), [*FACT_KEY], "left").where("NOT (new <=> old)")
    return pairs.select(*FACT_KEY, *(F.col(f"{side}.{m}").alias(f"{side}_{m}") for m in measures for side in ("old", "new")))


def filter_choices(spark: SparkSession, target: str, selections: DataFrame, version: str | None = None) -> DataFrame:
    """What each drop-down of the filter screen offers for every selection (rid, pid, icode), from the store alone."""
    store = Store(spark, target)
    version = version or store.latest()
    dims = (scan_table(spark, target, name, version) for name in ("economies", "indicators", "products"))
    return facets.offered_choices(selections, store.read("choices", version=version), *dims)


def revised_answers(spark: SparkSession, target: str, requests: DataFrame, old: str, new: str) -> DataFrame:
    """Years of search answers that version ``new`` changed or added, one row per request and year.

    Only facts that changed are joined to the searches, so the cost follows the
    delivery and not the store.
    """
    dims = [scan_table(spark, target, name, new) for name in ("economies", "indicators", "products")]
    completed = search.complete_requests(search.resolve_requests(requests, *dims), *dims, open_ended=True)
    asked = completed.where("error IS NULL").select("request_id", "icode", F.col("rid").alias("rcode"), F.col("pid").alias("pcode"), "procode", "syear", "eyear")
    changed = changed_facts(spark, target, old, new)
    found = asked.join(changed, ["icode", "rcode", "pcode", "procode"]).where("year BETWEEN syear AND eyear")
    measures = ("tradevalue", "growthrate", "percentage")
    return found.select("request_id", "year", *(f"{side}_{m}" for m in measures for side in ("old", "new")))


def write_clustered_trade(spark: SparkSession, trade: DataFrame, target: str) -> DataFrame:
    """Store the facts laid out for lookups and return them read back."""
    scratch, store = Scratch(spark, "clustered"), Store(spark, target)
    version = store.publish({"trade": scratch.store(trade, "trade")}, writers={"trade": write_clustered})
    scratch.drop()
    return store.read("trade", TRADE_SCHEMA, version)


def store_and_scan_economies(spark: SparkSession, economies: DataFrame, target: str) -> DataFrame:
    """Store the economy table, then read it back under its declared schema."""
    store = Store(spark, target)
    version = store.publish({"economies": economies})
    return store.read("economies", ECONOMIES_SCHEMA, version)


def add_profile(spark: SparkSession, merchandise: DataFrame, services: DataFrame, target: str) -> DataFrame:
    """Sketch a delivery of both feeds and return the profile of all deliveries so far, none of which is read again."""
    store = Store(spark, target)
    earlier = store.commit().folders["sketches"] if store.latest() else []
    store.publish({"sketches": profiling.profile_sketches(merchandise, services)}, shared={"sketches": earlier})
    return profiling.profile_from_sketches(store.read("sketches"))


def scan_table(spark: SparkSession, target: str, name: str, version: str | None = None) -> DataFrame:
    """Read one stored warehouse table with its declared column types."""
    return Store(spark, target).read(name, SCHEMAS[name], version)


def facet_refresh(spark: SparkSession, trade: DataFrame, target: str) -> DataFrame:
    """Rebuild every facet as its own stored table, replaced as one refresh.

    Returns the committed facets as (facet, selection, codes) rows with the
    codes as JSON arrays.
    """
    trade = materialize(trade.select("icode", "rcode", "pcode", "procode").distinct())
    store = Store(spark, target)
    version = store.publish(facets.all_facets(trade))
    stored = {name: store.read(name, version=version) for name in facets.FACETS}
    return facets.facets_as_json(stored)


def write_quality_report(spark: SparkSession, w: quality.Warehouse, target: str) -> DataFrame:
    """Write the quality report as a table next to the load and read it back."""
    w = _materialized(w)
    store = Store(spark, target)
    version = store.publish({"quality_report": quality.quality_report(w)})
    return store.read("quality_report", version=version)


def append_to_database(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    batchsize: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Append built tables to tables of an external database over JDBC.

    Each executor opens its own connection and inserts in batches of
    ``batchsize`` rows; ``num_partitions`` caps the concurrent connections.
    Tables are appended in the order given, dimensions before facts, so that
    the database's own reference checks hold at each step.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    for name, df in tables.items():
        out = df
        if num_partitions is not None:
            out = df.repartition(num_partitions)
        out.write.jdbc(url, name, mode="append", properties=props)
