"""Scalar expressions: rounding, customer ids, internal codes, exact ratios."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from tillroll.functions import (
    cents_half_even,
    customer_text,
    is_internal_code,
    ratio_half_even,
    ratio_half_up,
    stored_price,
)


def test_line_revenue_rounds_like_dataframe_libraries(spark):
    random.seed(7)
    pairs = [(random.randint(-500, 500), random.randint(-50000, 50000) / 1000) for _ in range(3000)]
    pairs += [(1, 0.125), (3, 0.145), (-3, 0.145), (1, 2.675), (7, 1.005), (0, 3.3)]
    df = spark.createDataFrame(pairs, "q long, p double")
    got = df.select("q", "p", cents_half_even(F.col("q") * F.col("p")).alias("r")).collect()
    for row in got:
        want = np.round(np.float64(row.q) * np.float64(row.p), 2)
        assert float(row.r) == float(want), (row.q, row.p, row.r, want)


def test_revenue_of_nan_is_null(spark):
    df = spark.createDataFrame([(2, float("nan")), (None, 1.0)], "q long, p double")
    assert [r[0] for r in df.select(cents_half_even(F.col("q") * F.col("p"))).collect()] == [None, None]


def test_stored_price_uses_shortest_decimal_form(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (2.675,), (0.1,), (float("nan"),)], "p double")
    got = [r[0] for r in df.select(stored_price("p")).collect()]
    assert got == [Decimal("0.13"), Decimal("1.01"), Decimal("2.68"), Decimal("0.10"), None]


def test_customer_text(spark):
    values = [(None,), (float("nan"),), (0.0,), (17850.0,), (100200.0,), (12.7,), (-0.0,)]
    df = spark.createDataFrame(values, "c double")
    got = [r[0] for r in df.select(customer_text("c")).collect()]
    assert got == ["UNKNOWN", "UNKNOWN", "UNKNOWN", "17850", "100200", "12", "UNKNOWN"]


def test_internal_codes(spark):
    codes = ["POST", "GIFT_5", "dcgs1", "gift_0001_10", "DCGS01", "", None, "1ABC", "20345a", " 123", "M"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(is_internal_code("c")).collect()]
    assert got == [1, 1, 1, 0, 0, 0, 0, 0, 0, 1, 1]


def test_exact_ratios_match_decimal_arithmetic(spark):
    random.seed(11)
    rows = [(Decimal(random.randint(-10**7, 10**7)) / 100, Decimal(random.randint(1, 10**5)) / 100) for _ in range(1500)]
    rows += [(Decimal("1.25"), Decimal("1")), (Decimal("-1.25"), Decimal("1")), (Decimal("0.5"), Decimal("0.4"))]
    df = spark.createDataFrame(rows, "n decimal(22,2), d decimal(22,2)")
    got = df.select("n", "d", ratio_half_up("n", "d", 2, 100).alias("u"), ratio_half_even("n", "d", 1).alias("e"))
    for r in got.collect():
        assert r.u == (r.n * 100 / r.d).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r.e == (r.n / r.d).quantize(Decimal("0.1"), ROUND_HALF_EVEN)


def test_ratio_of_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(5, 0)], "n long, d long")
    assert df.select(ratio_half_up("n", "d", 2)).first()[0] is None
    assert not math.isnan(df.select(ratio_half_up("n", F.lit(2), 0)).first()[0])


def test_ratios_with_negative_denominators(spark):
    from tillroll.functions import ratio_half_even, ratio_half_up

    pairs = [(5, -2, -3, -2), (-5, -2, 3, 2), (-5, 2, -3, -2), (7, -2, -4, -4)]
    table = spark.createDataFrame(pairs, "n int, d int, up int, even int")
    for r in table.withColumns({"a": ratio_half_up("n", "d", 0), "b": ratio_half_even("n", "d", 0)}).collect():
        assert (int(r.a), int(r.b)) == (r.up, r.even)


def test_customer_numbers_in_text(spark):
    from tillroll.schemas import TRANSACTIONS_SCHEMA
    from tillroll.sources.tables import conform_transactions

    texts = {"17850": 17850.0, " 17850.0 ": 17850.0, "17850D": None, "17850f": None, "0x1p3": None, "NaN": None, "Infinity": None, "": None, "1e3": 1000.0}
    at = TRANSACTIONS_SCHEMA.fieldNames().index("customer_id")
    rows = [tuple(t if i == at else None for i in range(len(TRANSACTIONS_SCHEMA))) for t in texts]
    found = conform_transactions(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)).select("CustomerID").collect()
    assert [r[0] for r in found] == list(texts.values())
