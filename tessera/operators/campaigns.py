"""Whom to call and which merchants to pair: lists for the bank's campaigns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.timefmt import as_timestamp, ntz_literal
from tessera.operators.customers import current_customers
from tessera.operators.ordering import with_position_within
from tessera.operators.transactions import DEFAULT_AS_OF


def retention_call_list(customers: DataFrame, txns: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Churn-prone customers with fewer transactions in the ``days`` before ``as_of`` than
    in as many days before those, by branch: the highest income is called first.

    Transactions are counted per customer before they are joined."""
    end = as_timestamp(as_of)
    middle, start = (end - dt.timedelta(days=n * days) for n in (1, 2))
    when = F.col("event_time")
    lately = txns.where("customer_id is not null").where((when >= ntz_literal(start)) & (when < ntz_literal(end)))
    recent = when >= ntz_literal(middle)
    counts = lately.groupBy("customer_id").agg(F.count_if(recent).alias("recent_txns"), F.count_if(~recent).alias("previous_txns"))
    less = current_customers(customers).where("churn_prone").join(counts.where("recent_txns < previous_txns"), "customer_id")
    listed = less.select("branch", "customer_id", "name", "preferred_channel", "email", "monthly_income", "recent_txns", "previous_txns")
    placed = with_position_within(listed, "branch", [F.desc_nulls_last("monthly_income"), F.asc("customer_id")])
    return placed.select("branch", F.col("position").cast("int").alias("position"), *listed.columns[1:])


def merchant_affinity(txns: DataFrame) -> DataFrame:
    """Pairs of merchants with customers in common, and their ``lift``: how many times
    more they share than if customers chose merchants independently.

    A merchant's customers are kept as bits, 64 customers with adjoining ids to
    a number. Two merchants are compared once for each such number instead of once
    for each customer, and how often a customer buys costs nothing."""
    bought = txns.where("txn_type = 'gasto' and customer_id is not null and merchant_name is not null")
    bit = F.expr("shiftleft(1L, cast(customer_id & 63 as int))")
    users = bought.groupBy(F.shiftright("customer_id", 6).alias("block"), F.col("merchant_name").alias("merchant")).agg(F.bit_or(bit).alias("users"))
    sizes = users.groupBy("merchant").agg(F.sum(F.bit_count("users")).alias("customers"))
    everyone = users.groupBy("block").agg(F.bit_or("users").alias("users")).agg(F.sum(F.bit_count("users"))).scalar()

    a, b = (users.select("block", F.col("merchant").alias(f"merchant_{x}"), F.col("users").alias(f"_{x}")) for x in "ab")
    both = F.bit_count(F.col("_a").bitwiseAND(F.col("_b")))
    shared = a.join(b, "block").where("merchant_a < merchant_b").where(both > 0).groupBy("merchant_a", "merchant_b").agg(F.sum(both).alias("shared_customers"))
    for x in "ab":
        shared = shared.join(sizes.select(F.col("merchant").alias(f"merchant_{x}"), F.col("customers").alias(f"customers_{x}")), f"merchant_{x}")
    lift = F.col("shared_customers").cast("double") * everyone / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return shared.select("merchant_a", "merchant_b", "customers_a", "customers_b", "shared_customers", lift.alias("lift"))
