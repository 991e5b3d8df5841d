"""The dimensions combine the lines before they pick one for each member. All lines are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators.cleaning import clean_lines
from tillroll.operators.modelling import customer_profiles, product_representatives
from tillroll.schemas import RAW_SCHEMA


@pytest.fixture()
def lines(spark):
    day = lambda d: dt.datetime(2024, 3, d)
    nan = float("nan")
    rows = [
        (1, "1", "10", "A", 300, day(9), 2.0, 7.0, "FR"),
        (2, "1", "10", "B", 1, day(8), 5.0, 7.0, "UK"),
        (3, "2", "10", "C", 1, day(7), 5.0, 8.0, "UK"),
        (4, "C3", "10", "D", -500, day(6), nan, 8.0, "UK"),
        (5, "C4", "11", "E", -1, day(5), nan, 9.0, "UK"),
    ]
    return clean_lines(spark.createDataFrame(rows, RAW_SCHEMA))


def test_members_keep_their_first_and_dearest_lines(lines):
    products = {r.stockcode: (r.rep.description, r.first_row) for r in product_representatives(lines).collect()}
    assert products == {"10": ("B", 1), "11": ("E", 5)}
    customers = {r.first_row: (r.segment, r.country, r.first_order_date.day) for r in customer_profiles(lines).collect()}
    assert customers == {1: ("B2B", "FR", 8), 3: ("B2C", "UK", 6), 5: ("B2C", "UK", 5)}


@pytest.mark.parametrize("members", [product_representatives, customer_profiles])
def test_lines_are_not_sorted_to_combine_them(lines, members):
    plan = members(lines)._jdf.queryExecution().executedPlan().toString()
    nearest_to_the_lines = [step for step in plan.splitlines() if "Aggregate" in step][-1]
    assert "HashAggregate" in nearest_to_the_lines
