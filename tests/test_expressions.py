"""Scalar rules checked against plain-Python brute force on odd inputs."""

from __future__ import annotations

import random
import re
from decimal import ROUND_DOWN, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.expressions import (
    normalize_code,
    parse_int,
    parse_measure,
    rounded_ratio,
    with_measure,
)

INT64 = (-(2**63), 2**63 - 1)
SHAPE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def measure_by_hand(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if not SHAPE.fullmatch(t):
        return None
    mantissa, _, exponent = t.lower().partition("e")
    if exponent and len(exponent.lstrip("+-").lstrip("0")) > 9:
        big = Decimal(mantissa) != 0 and not exponent.startswith("-")
        return None if big else 0
    v = int(Decimal(t).to_integral_value(rounding=ROUND_DOWN)) if Decimal(mantissa) != 0 else 0
    return v if INT64[0] <= v <= INT64[1] else None


ODD_VALUES = [
    "857.9", "-40.9", "1e3", "-0", " 57 ", "1,234.5", "NaN", "−5", "..", "12.7.1",
    "3000000000", "0.0000001", "", "  ", ".5", "5.", "+7", "1E+03", "1e-2", "n/a", "1 024",
    "9223372036854775807", "9223372036854775808", "-9223372036854775808", "-9223372036854775809",
    "99999999999999999999.9e-2", "1e19", "1e18", "0.99999999999999999999999", "-0.9",
    "00000000000000000000000012", "1e0000000003", "1e99999999999", "1e-99999999999",
    "\t12\t", "12 ", "0e999999999999", "000.000", "+.5e1", "-.5e1", "1.5e0", "12e-1",
    "123456789012345678", "1234567890123456789", "12345678901234567890", None,
]


def test_measure_matches_brute_force(spark):
    df = spark.createDataFrame([(v,) for v in ODD_VALUES], "v string")
    got = [r["m"] for r in with_measure(df, "v", "m").collect()]
    assert got == [measure_by_hand(v) for v in ODD_VALUES]
    got_col = [r["m"] for r in df.select(parse_measure(F.col("v")).alias("m")).collect()]
    assert got_col == got


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.eE+- ", max_size=12), min_size=1, max_size=40))
def test_measure_random_texts(spark, texts):
    df = spark.createDataFrame([(v,) for v in texts], "v string")
    got = [r["m"] for r in with_measure(df, "v", "m").collect()]
    assert got == [measure_by_hand(v) for v in texts]


def round_by_hand(a, b, digits):
    if a is None or b is None or b == 0:
        return None
    q = Fraction(a, b) * 10**digits
    n = abs(q.numerator) * 2 + abs(q.denominator)
    r = n // (2 * abs(q.denominator))
    return float(Fraction(r if q >= 0 else -r, 10**digits))


def test_rounded_ratio_matches_exact_fractions(spark):
    rng = random.Random(7)
    pairs = [(57, 800), (-40, 200), (20, -40), (0, -5), (1, 0), (None, 3), (3, None), (1, 3), (2, 3)]
    for _ in range(300):
        scale = rng.choice([10, 1000, 10**6, 10**10, 10**12, 2**62])
        pairs.append((rng.randint(-scale, scale), rng.randint(-scale, scale)))
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    for digits in (4, 5):
        out = df.select("a", "b", rounded_ratio(F.col("a"), F.col("b"), digits).alias("r")).collect()
        for row in out:
            assert row["r"] == round_by_hand(row["a"], row["b"], digits), (row, digits)


def test_growth_change_beyond_64_bits(spark):
    big = 2**63 - 1
    df = spark.createDataFrame([(big, -big), (-big, big), (5, 4)], "v bigint, p bigint")
    out = df.select(rounded_ratio(F.col("v"), F.col("p"), 5, subtract=F.col("p")).alias("g")).collect()
    assert [r["g"] for r in out] == [-2.0, -2.0, 0.25]


def test_normalize_code_rules(spark):
    codes = ["000", "040", "004", "4", "0", "004A", " 04", "RG1", "GRP100", "00", "0x1", None]
    df = spark.createDataFrame([(c,) for c in codes], T.StructType([T.StructField("c", T.StringType())]))
    once = df.select(normalize_code(F.col("c")).alias("n"))
    twice = once.select(normalize_code(F.col("n")).alias("n"))
    got = [r["n"] for r in once.collect()]
    assert got == ["0", "40", "4", "4", "0", "004A", " 04", "RG1", "GRP100", "0", "0x1", None]
    assert [r["n"] for r in twice.collect()] == got


def test_parse_int(spark):
    texts = ["2001", " 2001 ", "+7", "-1", "20.0", "2001a", "", None, "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["y"] for r in df.select(parse_int(F.col("t")).alias("y")).collect()]
    assert got == [2001, 2001, 7, -1, None, None, None, None, None]


def test_common_values_run_as_machine_code(spark):
    """The JVM compiles methods of up to 8000 bytes; longer ones run many times slower."""
    df = spark.range(10).selectExpr("id AS v", "id + 1 AS p", "CAST(id AS STRING) AS t")
    growth, share = rounded_ratio(F.col("v"), F.col("p"), 5, subtract=F.col("p")), rounded_ratio(F.col("v"), F.col("p"), 5)
    for plan in (df.select(growth.alias("g"), share.alias("s")), with_measure(df, "t", "m")):
        executed = plan._jdf.queryExecution().executedPlan()
        code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(executed)
        assert all(int(size) < 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", code))
