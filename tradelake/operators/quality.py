"""Data-quality checks over the four warehouse tables.

Parquet enforces no keys, so each constraint of the warehouse is an
operator returning its violations. Every check is one or two aggregations
whose output is bounded by the number of violating key values, and the
reference check is a join whose small side is a dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.facts import deal_narrow
from tradelake.sources.tables import materialize

# Key columns of each table; economies also has a unique name.
UNIQUE_KEYS = (
    ("indicators", ("icode",)),
    ("products", ("procode",)),
    ("economies", ("ecode",)),
    ("economies", ("ename",)),
    ("trade", ("icode", "rcode", "pcode", "procode", "year")),
)

# Columns that must hold a value.
REQUIRED_COLUMNS = {
    "indicators": ("icode", "category"),
    "products": ("procode", "product", "classification_code"),
    "economies": ("ecode", "ename", "is_reporter", "is_partner", "is_region", "is_group"),
    "trade": ("icode", "rcode", "pcode", "procode", "year", "frequency", "unitcode", "unit", "tradevalue"),
}

# Fact columns and the dimension column they reference.
FOREIGN_KEYS = (
    ("icode", "indicators", "icode"),
    ("rcode", "economies", "ecode"),
    ("pcode", "economies", "ecode"),
    ("procode", "products", "procode"),
)

# Widest text each column may hold, in characters.
WIDTHS = {
    "indicators": {"icode": 10, "category": 60, "indicator": 100},
    "products": {"procode": 10, "product": 70, "classification_code": 10, "classification": 70},
    "economies": {"ecode": 5, "ename": 100, "iso3a": 6},
    "trade": {
        "icode": 10,
        "rcode": 5,
        "pcode": 5,
        "procode": 10,
        "frequency": 6,
        "unitcode": 5,
        "unit": 20,
        "valueflagcode": 5,
        "valueflag": 20,
    },
}

# Inclusive ranges of the numeric fact columns.
RANGES = {
    "trade": {
        "year": (1951, 2049),
        "tradevalue": (-2147483648, 2147483647),
        "growthrate": (-9999.9999, 9999.9999),
    }
}


@dataclass(frozen=True)
class Warehouse:
    indicators: DataFrame
    products: DataFrame
    economies: DataFrame
    trade: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(w: Warehouse, keys=UNIQUE_KEYS, stored: bool = False) -> DataFrame:
    """Key values held by more than one row, with their row count.

    Facts as built already lie in tasks of equal numbers of rows, by their
    keys. ``stored`` tables don't; they are counted and dealt out like that.
    """
    parts = []
    for table, cols in keys:
        df = w.table(table)
        if stored:
            df = deal_narrow(df.select(*cols), df.count(), *cols)
        value = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        parts.append(
            df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                value.alias("key_value"),
                "n",
            )
        )
    return _union_all(parts)


def _column_profile(w: Warehouse, table: str, required, widths, ranges) -> DataFrame:
    rules = [(c, "null", F.col(c).isNull()) for c in required.get(table, ())]
    for c, limit in widths.get(table, {}).items():
        rules.append((c, "width", F.length(F.col(c)) > limit))
    for c, (lo, hi) in ranges.get(table, {}).items():
        rules.append((c, "range", (F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))))
    counts = w.table(table).agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{c}__{rule}") for c, rule, cond in rules]
    )
    stack = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"{c}__{rule}").alias("n")
                )
                for c, rule, _ in rules
            ]
        )
    )
    return counts.select(F.lit(table).alias("table_name"), stack)


def column_profile(w: Warehouse, required=REQUIRED_COLUMNS, widths=WIDTHS, ranges=RANGES) -> DataFrame:
    """NULL counts and width and range breaches of every table, one pass each.

    One row per (table_name, column_name, rule), rule being ``null``,
    ``width`` or ``range``, with n the number of rows concerned.
    """
    tables = sorted(set(required) | set(widths) | set(ranges))
    return _union_all([_column_profile(w, t, required, widths, ranges) for t in tables])


def check_not_null(
    w: Warehouse, required=REQUIRED_COLUMNS, profile: DataFrame | None = None
) -> DataFrame:
    """NULL count of every required column, zeros included."""
    profile = profile if profile is not None else column_profile(w, required, {}, {})
    return profile.where(F.col("rule") == "null").select(
        "table_name", "column_name", F.col("n").alias("nulls")
    )


def check_domains(
    w: Warehouse, widths=WIDTHS, ranges=RANGES, profile: DataFrame | None = None
) -> DataFrame:
    """Over-wide texts and out-of-range numbers; only rules with findings."""
    profile = profile if profile is not None else column_profile(w, {}, widths, ranges)
    return profile.where(F.col("rule").isin("width", "range") & (F.col("n") > 0)).select(
        "table_name", "column_name", "rule", "n"
    )


def check_foreign_keys(w: Warehouse, references=FOREIGN_KEYS) -> DataFrame:
    """Fact codes without a dimension row, with the number of facts using them.

    One pass over the facts: each row yields one (column, code) pair per
    reference, counted map-side, and the counts are anti-joined once with
    the dimension keys tagged by the fact column they serve.
    """
    pairs = F.inline(
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c, _, _ in references]
        )
    )
    used = (
        w.trade.select(pairs)
        .where(F.col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = _union_all(
        [
            w.table(table).select(F.lit(fact_col).alias("column_name"), F.col(dim_col).alias("code"))
            for fact_col, table, dim_col in references
        ]
    ).distinct()
    return used.join(known, ["column_name", "code"], "left_anti").select("column_name", "code", "n")


def quality_report(w: Warehouse) -> DataFrame:
    """Every finding of stored tables as (check, table_name, column_name, n)."""
    unique = (
        check_unique(w, stored=True)
        .groupBy("table_name", "key_columns")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("unique").alias("check"), "table_name", F.col("key_columns").alias("column_name"), "n")
    )
    # One pass per table for NULLs and domains; the profile is a few dozen
    # rows, materialised so both findings read it rather than the tables.
    profile = materialize(column_profile(w))
    not_null = check_not_null(w, profile=profile).where(F.col("nulls") > 0).select(
        F.lit("not_null").alias("check"), "table_name", "column_name", F.col("nulls").alias("n")
    )
    refs = (
        check_foreign_keys(w)
        .groupBy("column_name")
        .agg(F.sum("n").alias("n"))
        .select(F.lit("foreign_key").alias("check"), F.lit("trade").alias("table_name"), "column_name", "n")
    )
    domains = check_domains(w, profile=profile).select(
        F.col("rule").alias("check"), "table_name", "column_name", "n"
    )
    return _union_all([unique, not_null, refs, domains]).select(
        "check", "table_name", "column_name", F.col("n").cast("bigint").alias("n")
    )


def load_checks(w: Warehouse) -> DataFrame:
    """The checks that stored tables must pass to be loaded: keys, required values and references.

    ``n`` counts offending key values for uniqueness and rows otherwise.
    """
    load_required = {
        "indicators": ("icode", "category"),
        "products": ("procode", "product", "classification_code"),
        "economies": ("ecode", "ename"),
        "trade": ("icode", "rcode", "pcode", "procode", "year", "frequency", "unitcode", "unit", "tradevalue"),
    }
    unique = (
        check_unique(w, stored=True)
        .groupBy("table_name", "key_columns")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("unique").alias("check"), "table_name", F.col("key_columns").alias("column_name"), "n")
    )
    not_null = check_not_null(w, load_required).where(F.col("nulls") > 0).select(
        F.lit("not_null").alias("check"), "table_name", "column_name", F.col("nulls").alias("n")
    )
    refs = (
        check_foreign_keys(w)
        .groupBy("column_name")
        .agg(F.sum("n").alias("n"))
        .select(F.lit("foreign_key").alias("check"), F.lit("trade").alias("table_name"), "column_name", "n")
    )
    return _union_all([unique, not_null, refs]).select(
        "check", "table_name", "column_name", F.col("n").cast("bigint").alias("n")
    )
