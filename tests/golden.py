"""A small hand-made feed whose measures are worked out by hand.

All names and figures are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.sources.feeds import RAW_COLUMNS

NAMES = {
    "4": ("Alphaland", "ALP"),
    "004": ("Alphaland", "ALP"),
    "8": ("Betaland", "BET"),
    "008": ("Betaland", "BET"),
    "0": ("World", None),
    "000": ("World", None),
    "EU1": ("Europe", None),
}

# feed, indicator, class, reporter, partner, product, year, value,
# then the expected tradevalue, growthrate and percentage.
FACTS = [
    ("merchandise", "ITS_MTV_AX", "GOODS", "4", "0", "TO", "2000", "800", 800, None, 1.0),
    ("merchandise", "ITS_MTV_AX", "GOODS", "4", "0", "TO", "2001", "857.9", 857, 0.0713, 1.0),
    ("merchandise", "ITS_MTV_AX", "GOODS", "4", "0", "AG", "2000", "300", 300, None, 0.375),
    ("merchandise", "ITS_MTV_AX", "GOODS", "4", "0", "AG", "2001", "400", 400, 0.3333, 0.46674),
    ("merchandise", "ITS_MTV_AX", "GOODS", "4", "0", "AG", "2003", "500", 500, None, None),
    ("merchandise", "ITS_MTV_AM", "GOODS", "4", "0", "TO", "2000", "0.6", 0, None, None),
    ("merchandise", "ITS_MTV_AM", "GOODS", "4", "0", "TO", "2001", "1000", 1000, None, 1.0),
    ("merchandise", "ITS_MTV_AM", "GOODS", "4", "0", "AG", "2000", "300", 300, None, None),
    ("merchandise", "ITS_MTV_AM", "GOODS", "4", "0", "AG", "2001", "400", 400, 0.33333, 0.4),
    ("services", "ITS_CS_AX6", "BOP6", "004", "000", "S", "2005", "200", 200, None, 1.0),
    ("services", "ITS_CS_AX6", "BOP6", "004", "000", "SF", "2005", "-40.9", -40, None, -0.2),
    ("services", "ITS_CS_AX6", "BOP6", "004", "000", "SF", "2006", "20", 20, -1.5, None),
    ("services", "ITS_CS_AX5", "BOP5", "008", "EU1", "S200", "2005", "90", 90, None, 1.0),
    ("services", "ITS_CS_AX5", "BOP5", "008", "EU1", "S205", "2005", "30", 30, None, 0.33333),
    ("services", "ITS_CS_AX5", "BOP6", "008", "EU1", "SF", "2005", "10", 10, None, None),
    ("services", "ITS_OTHER", "BOP6", "004", "000", "S", "2005", "7", None, None, None),
]


def raw_row(fact) -> dict:
    feed, icode, clcode, rep, par, procode, year, value = fact[:8]
    rname, riso = NAMES[rep]
    pname, piso = NAMES[par]
    return {
        "IndicatorCode": icode,
        "IndicatorCategory": "Category",
        "Indicator": icode,
        "ReporterCode": rep,
        "Reporter": rname,
        "ReporterISO3A": riso,
        "PartnerCode": par,
        "Partner": pname,
        "PartnerISO3A": piso,
        "ProductCode": procode,
        "Product": procode,
        "ProductClassificationCode": clcode,
        "ProductClassification": clcode,
        "Year": year,
        "Frequency": "Annual",
        "UnitCode": "USM",
        "Unit": "Million US dollar",
        "ValueFlagCode": None,
        "ValueFlag": None,
        "Value": value,
    }


def feed(spark: SparkSession, name: str, extra: list[dict] | None = None) -> DataFrame:
    rows = [raw_row(f) for f in FACTS if f[0] == name] + (extra or [])
    schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], schema)


def groups(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("World", False), ("Europe", True)], "name string, is_region boolean")


def expected_facts() -> list[tuple]:
    out = []
    for f in FACTS:
        if f[8] is None:
            continue
        rcode = f[3].lstrip("0") or "0"
        pcode = f[4].lstrip("0") or "0" if f[4].isdigit() else f[4]
        out.append((f[1], rcode, pcode, f[5], int(f[6]), f[8], f[9], f[10]))
    return sorted(out, key=repr)
