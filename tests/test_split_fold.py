"""A user with most of the orders, folded in blocks, against the plain fold."""

import random

import pytest
from eventide.plans import orders
from tests.compare import assert_same, spark_rows


@pytest.fixture(scope="module")
def feed(spark):
    rng = random.Random(21)
    rows, threshold = [], {"tea": 50.0, "rare": 40_000.0, "none": None}
    for seq in range(12_000):
        if seq % 997 == 0:
            threshold["tea"] = rng.choice([10.0, 75.5, 120.0])
        category = rng.choices(["tea", "rare", "none"], [6, 1, 1])[0]
        user = "88" if rng.random() < 0.8 else str(rng.randrange(300))
        rows.append((seq * 3, category, None if user == "7" else user, rng.choice([0.1, 3.3, 19.99, -4.2, 7.0]), threshold[category]))
    return spark.createDataFrame(rows, "seq long, category string, id string, amount double, threshold double").repartition(5)


def test_job_with_small_blocks(spark, data_root):
    tables = f"{data_root}/odd"
    got, want = orders.reward_trace_of(spark, tables, rows_per_block=50), orders.reward_trace_of(spark, tables)
    assert_same(spark_rows(got), spark_rows(want), want.columns)
