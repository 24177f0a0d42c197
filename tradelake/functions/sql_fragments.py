"""DuckDB SQL fragments used by the reference statements of the queries.

Each query that can be stated in SQL keeps that statement beside its code
and the tests run it in DuckDB over the same input tables, registered as
views under their names. These fragments are the shared first steps: empty
fields as NULL, numeric parsing and code normalisation.
"""

from __future__ import annotations

RAW_COLUMNS = (
    "IndicatorCode",
    "IndicatorCategory",
    "Indicator",
    "ReporterCode",
    "Reporter",
    "ReporterISO3A",
    "PartnerCode",
    "Partner",
    "PartnerISO3A",
    "ProductCode",
    "Product",
    "ProductClassificationCode",
    "ProductClassification",
    "Year",
    "Frequency",
    "UnitCode",
    "Unit",
    "ValueFlagCode",
    "ValueFlag",
    "Value",
)

_SELECT_RAW = ", ".join(f"nullif(\"{c}\", '') AS \"{c}\"" for c in RAW_COLUMNS)

# CTEs rm and rs: the two feeds as twenty text columns, empty fields NULL.
RAW_CTES = (
    f"rm AS (SELECT {_SELECT_RAW} FROM merchandise_feed), "
    f"rs AS (SELECT {_SELECT_RAW} FROM services_feed)"
)

_BLANKS = "' \t\n\x0b\f\r'"


def sql_measure(col: str) -> str:
    t = f"trim({col}, {_BLANKS})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN try_cast(trunc(try_cast({t} AS DECIMAL(38,10))) AS BIGINT) END)"
    )


def sql_int(col: str) -> str:
    t = f"trim({col}, {_BLANKS})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END)"


def sql_norm(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]+') "
        f"THEN coalesce(nullif(ltrim({col}, '0'), ''), '0') ELSE {col} END)"
    )


def sql_ratio(a: str, b: str, digits: str) -> str:
    """Exact half-away-from-zero rounding of a / b in integer arithmetic."""
    s = f"(10::HUGEINT ** {digits})::HUGEINT"
    return (
        f"(CASE WHEN ({b}) <> 0 THEN sign({a}) * sign({b}) * "
        f"((2 * abs(({a})::HUGEINT) * {s} + abs(({b})::HUGEINT)) // (2 * abs(({b})::HUGEINT)))"
        f"::DOUBLE / ({s})::DOUBLE END)"
    )
