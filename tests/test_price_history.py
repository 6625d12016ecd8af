"""Price runs equal the prices of every single day."""

from __future__ import annotations

import random
from datetime import date, timedelta

from shelfline.operators.price_history import highest_runs, price_history
from shelfline.operators.pricing import prices_valid_on
from shelfline.plans.core import build, price_history_by_product
from tests.compare import spark_rows

FIRST = date(2025, 1, 1)


def test_every_day_equals_the_prices_valid_on_it(spark):
    """Made-up ranges of a few products: open, overlapping, adjoining, ending before they start, without price or start."""
    draw = random.Random(8)
    day = lambda most: FIRST + timedelta(draw.randint(0, most))
    rows = [
        (draw.choice(["1", "2", "3", " 1", None]), draw.choice(["store", "ecom", "store", "wholesale", None]), draw.choice([None, 1, 2, 2, 5, 8]), draw.random() < 0.5,
         draw.choice([None, *[day(50)] * 9]), draw.choice([None, day(60), day(60), day(60)]))
        for _ in range(160)
    ]
    staged = spark.createDataFrame(rows, "upc_gtin string, channel string, price int, is_current boolean, valid_from date, valid_to date")
    staged = staged.selectExpr("* EXCEPT (price)", "CAST(price AS DECIMAL(10,2)) AS price").cache()
    keys = spark.createDataFrame([("1",), ("1",), ("2",), ("3",), ("4",)], "natural_key string")
    runs = price_history(staged, keys).collect()
    for i in range(-1, 65):
        today = FIRST + timedelta(i)
        valid = [(r.upc_gtin, r.price_store, r.price_ecom) for r in runs if r.valid_from <= today and (r.valid_to is None or today <= r.valid_to)]
        want = [tuple(r) for r in prices_valid_on(staged, today).collect() if r.upc_gtin in ("1", "2", "3") and (r.price_store, r.price_ecom) != (None, None)]
        assert sorted(valid, key=str) == sorted(want, key=str)
    for a in runs:
        for b in runs:
            if a.upc_gtin == b.upc_gtin and a.valid_to and b.valid_from == a.valid_to + timedelta(1):
                assert (a.price_store, a.price_ecom) != (b.price_store, b.price_ecom)


def test_runs_join_and_split():
    assert list(highest_runs([(1, 3, 5, None), (2, 9, 4, None), (4, 5, 5, None), (20, 21, None, 0)])) == [(1, 5, 5, None), (6, 9, 4, None), (20, 21, None, 0)]
    assert list(highest_runs([])) == []


def test_repeated_rows_change_nothing(spark, odd_dir):
    once = price_history_by_product(spark, odd_dir)
    b = build(spark, odd_dir)
    twice = price_history(b.stg_pricing.union(b.stg_pricing), b.s_product_keys)
    assert spark_rows(once) == spark_rows(twice) and once.count() > 0
