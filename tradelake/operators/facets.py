"""Choice lists of the filter screen, year pickers and load summaries.

Every facet is a ``distinct`` over two to four code columns of the fact
table, run map-side first, followed by one ``collect_list`` per selection.
A selection's list is bounded by the number of codes of one kind (economies,
indicators or products), never by the number of facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ECONOMY_KINDS = {0: "ordinary", 1: "group", 2: "region"}


def _codes_of(trade: DataFrame, keys: list[str], code: str, out: str) -> DataFrame:
    pairs = trade.select(*keys, code).where(F.col(code).isNotNull()).distinct()
    return pairs.groupBy(*keys).agg(F.array_sort(F.collect_list(code)).alias(out))


def partners_of(trade: DataFrame) -> DataFrame:
    """Per reporter, its sorted distinct partners."""
    return _codes_of(trade, ["rcode"], "pcode", "partners")


def indicators_of(trade: DataFrame) -> DataFrame:
    """Per reporter and partner, the sorted distinct indicators."""
    return _codes_of(trade, ["rcode", "pcode"], "icode", "indicators")


def products_of(trade: DataFrame) -> DataFrame:
    """Per reporter, partner and indicator, the sorted distinct products."""
    return _codes_of(trade, ["rcode", "pcode", "icode"], "procode", "products")


def products_of_indicator(trade: DataFrame) -> DataFrame:
    """Per indicator, every product it has facts for."""
    return _codes_of(trade, ["icode"], "procode", "products")


def reporters_of(trade: DataFrame) -> DataFrame:
    """Per partner, the sorted distinct reporters trading with it."""
    return _codes_of(trade, ["pcode"], "rcode", "reporters")


def codes_to_json(facet: DataFrame, name: str, keys: list[str], codes: str) -> DataFrame:
    """One facet as (facet, selection, codes) with the codes as a JSON array."""
    return facet.select(
        F.lit(name).alias("facet"),
        F.concat_ws("|", *[F.col(k) for k in keys]).alias("selection"),
        F.to_json(F.col(codes)).alias("codes"),
    )


FACETS = {
    "partners": (partners_of, ["rcode"], "partners"),
    "indicators": (indicators_of, ["rcode", "pcode"], "indicators"),
    "products": (products_of, ["rcode", "pcode", "icode"], "products"),
    "products_any": (products_of_indicator, ["icode"], "products"),
    "reporters": (reporters_of, ["pcode"], "reporters"),
}


def all_facets(trade: DataFrame) -> dict[str, DataFrame]:
    return {name: fn(trade) for name, (fn, _, _) in FACETS.items()}


def facets_as_json(facet_tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, (_, keys, codes) in FACETS.items():
        part = codes_to_json(facet_tables[name], name, keys, codes)
        out = part if out is None else out.unionByName(part)
    return out


# What each choice list of the filter screen offers, and the selections it depends on.
CHOICES = {
    "reporters": ("rcode", ["pcode"]),
    "partners": ("pcode", ["rcode"]),
    "indicators": ("icode", ["rcode", "pcode"]),
    "categories": ("procode", ["rcode", "pcode", "icode"]),
}
SELECTION = ["rcode", "pcode", "icode"]


def count_choices(trade: DataFrame) -> DataFrame:
    """Every code on every choice list with its number of facts: (drop_down, rcode, pcode, icode, code, facts).

    Selections that a list doesn't depend on are NULL.
    """
    series = trade.groupBy("icode", "rcode", "pcode", "procode").agg(F.count("*").alias("facts"))
    offers = [
        F.struct(F.lit(name).alias("drop_down"), *((F.col(c) if c in on else F.lit(None).cast("string")).alias(c) for c in SELECTION), F.col(code).alias("code"))
        for name, (code, on) in CHOICES.items()
    ]
    offered = series.select(F.explode(F.array(*offers)).alias("o"), "facts").select("o.*", "facts").where("code IS NOT NULL")
    return offered.groupBy("drop_down", *SELECTION, "code").agg(F.sum("facts").alias("facts"))


def revise_choices(choices: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Choices once the facts ``before`` are replaced by ``after``; a code without facts left is no longer offered."""
    less = count_choices(before).withColumn("facts", -F.col("facts"))
    moved = choices.unionByName(less).unionByName(count_choices(after))
    return moved.groupBy("drop_down", *SELECTION, "code").agg(F.sum("facts").alias("facts")).where("facts > 0")


def offered_choices(selections: DataFrame, choices: DataFrame, economies: DataFrame, indicators: DataFrame, products: DataFrame) -> DataFrame:
    """What each drop-down offers for every selection (rid, pid, icode) made, with labels.

    NULL counts as -1, unset. Without a partner all reporting economies are
    offered, without a reporter all partners; the other lists are empty then.
    """
    fields = {"rcode": "rid", "pcode": "pid", "icode": "icode"}
    made = selections.select(*(F.coalesce(f, F.lit("-1")).alias(c) for c, f in fields.items())).distinct()
    economy = _lowest_label(economies, "ecode", "ename")
    labels = {"indicators": _lowest_label(indicators, "icode", "indicator"), "categories": _lowest_label(products, "procode", "product")}
    out = None
    for name, (_, on) in CHOICES.items():
        asked = made.select(*on).distinct()
        offers = choices.where(F.col("drop_down") == name).select(*on, "code").join(asked, on, "left_semi")
        if name in ("reporters", "partners"):
            every = economies.where("is_reporter" if name == "reporters" else "is_partner").select(F.col("ecode").alias("code")).distinct()
            unset = every.withColumn(on[0], F.lit("-1")).join(asked, on, "left_semi")
            offers = offers.where(F.col(on[0]) != "-1").unionByName(unset)
        else:
            for c in on:
                offers = offers.where(F.col(c) != "-1")
        named = offers.join(labels.get(name, economy), "code", "left")
        shown = [(F.col(c) if c in on else F.lit(None).cast("string")).alias(f) for c, f in fields.items()]
        part = named.select(F.lit(name).alias("drop_down"), *shown, "code", "label")
        out = part if out is None else out.unionByName(part)
    return out


def year_bounds(trade: DataFrame) -> DataFrame:
    """The earliest and latest fact year."""
    return trade.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def year_options(
    spark: SparkSession, trade: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Every year between the fact bounds, optionally clipped to a range.

    The two bounds are read first; the years are then generated by
    ``spark.range`` so that even a very wide span is produced in parallel.
    """
    bounds = year_bounds(trade).first()
    lo, hi = bounds["min_year"], bounds["max_year"]
    if lo is None or hi is None:
        return spark.range(0).select(F.col("id").cast("int").alias("year"))
    if start is not None:
        lo = max(lo, start)
    if end is not None:
        hi = min(hi, end)
    if lo > hi:
        return spark.range(0).select(F.col("id").cast("int").alias("year"))
    return spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("year"))


def fact_row_count(trade: DataFrame) -> DataFrame:
    """Fact rows per indicator, plus a total row whose icode is NULL."""
    return trade.rollup("icode").agg(F.count(F.lit(1)).alias("rows"))


def _kind_condition(kind: int) -> Column | None:
    if kind == 0:
        return ~F.col("is_group")
    if kind == 1:
        return F.col("is_group")
    if kind == 2:
        return F.col("is_region")
    return None


def filter_economy_type(economies: DataFrame, kind: int | None = None) -> DataFrame:
    """Economies by kind: 0 ordinary, 1 groups, 2 regions.

    With ``kind`` None, every kind is listed with its number; any other kind
    gives no rows.
    """
    kinds = list(ECONOMY_KINDS) if kind is None else [kind]
    out = None
    for k in kinds:
        cond = _kind_condition(k)
        if cond is None:
            part = economies.where(F.lit(False))
        else:
            part = economies.where(F.coalesce(cond, F.lit(False)))
        part = part.select(F.lit(k).cast("int").alias("kind"), "ecode", "ename")
        out = part if out is None else out.unionByName(part)
    return out


def reporters_by_type(
    economies: DataFrame, trade: DataFrame, kind: int | None = None, partner: str | None = None
) -> DataFrame:
    """Reporter choices given an optional economy kind and an optional partner.

    Kind alone: all economies of that kind. Partner alone: its reporters.
    Both: the codes in both sets, as a semi-join. Neither, or an unknown
    kind: no rows.
    """
    by_partner = None
    if partner is not None:
        by_partner = (
            trade.where(F.col("pcode") == F.lit(partner))
            .select(F.col("rcode").alias("ecode"))
            .distinct()
        )
    if kind is None:
        if by_partner is None:
            return economies.select("ecode").where(F.lit(False))
        return by_partner
    of_kind = filter_economy_type(economies, kind).select("ecode").distinct()
    if by_partner is None:
        return of_kind
    return of_kind.join(by_partner, "ecode", "left_semi")


def _lowest_label(df: DataFrame, code: str, label: str) -> DataFrame:
    best = F.min(F.struct(F.col(label).isNull().alias("n"), F.col(label).alias("v")))
    return df.groupBy(F.col(code).alias("code")).agg(best["v"].alias("label"))


def lookup_labels(
    trade: DataFrame, economies: DataFrame, indicators: DataFrame, products: DataFrame
) -> DataFrame:
    """Labels for every code the fact table uses, by kind."""
    econ_codes = trade.select(F.inline(F.array(F.struct(F.col("rcode").alias("code")), F.struct(F.col("pcode").alias("code")))))
    parts = [
        ("economy", econ_codes.distinct(), _lowest_label(economies, "ecode", "ename")),
        ("indicator", trade.select(F.col("icode").alias("code")).distinct(), _lowest_label(indicators, "icode", "indicator")),
        ("product", trade.select(F.col("procode").alias("code")).distinct(), _lowest_label(products, "procode", "product")),
    ]
    out = None
    for kind, codes, labels in parts:
        part = codes.where(F.col("code").isNotNull()).join(labels, "code", "left").select(
            F.lit(kind).alias("kind"), "code", "label"
        )
        out = part if out is None else out.unionByName(part)
    return out


def series_gaps(trade: DataFrame) -> DataFrame:
    """Runs of missing years inside a series, one row (from_year, to_year) per run.

    A missing year leaves the next year without growth, so this is the list
    to review before trusting a series' growth rates.
    """
    series = ["icode", "rcode", "pcode", "procode"]
    years = trade.where(F.col("year").isNotNull()).select(*series, "year").distinct()
    following = F.lead("year").over(Window.partitionBy(*series).orderBy("year"))
    gaps = years.withColumn("_next", following).where(F.col("_next") > F.col("year") + 1)
    return gaps.select(*series, (F.col("year") + 1).alias("from_year"), (F.col("_next") - 1).alias("to_year"))
