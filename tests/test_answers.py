"""Assistant answers, catchments and campaign lists; rows written out here are made up for the test."""

import random
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F
from tessera.operators.campaigns import merchant_affinity
from tessera.operators.ordering import with_position_within


def test_positions_start_anew_in_every_group(spark):
    rows = [(random.Random(i).choice(["a", "b", None]), i) for i in range(200)]
    got = with_position_within(spark.createDataFrame(rows, "g string, v int"), "g", [F.desc("v")]).collect()
    for g in ("a", "b", None):
        values = sorted((v for h, v in rows if h == g), reverse=True)
        assert {r.v: r.position for r in got if r.g == g} == {v: i + 1 for i, v in enumerate(values)}


def test_affinity_of_customers_with_any_id(spark):
    bought = [(-1, "x"), (-1, "y"), (63, "x"), (63, "y"), (64, "x"), (64, "z"), (2**62, "y"), (2**62, "y"), (None, "x"), (5, None)]
    txns = spark.createDataFrame([(c, m, "gasto") for c, m in bought] + [(64, "y", "estorno")], "customer_id long, merchant_name string, txn_type string")
    got = {tuple(r) for r in merchant_affinity(txns).collect()}
    assert got == {("x", "y", 3, 3, 2, 2 * 4 / 9), ("x", "z", 3, 1, 1, 4 / 3)}
