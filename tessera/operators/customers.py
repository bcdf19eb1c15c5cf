"""Operators over the customer export and its join with transactions.

The export repeats customers (exact repeats and second versions of a row),
so outputs that list customers take distinct values, and counts count
distinct ids. Joins with transactions pre-aggregate the transactions per
customer first: the shuffle then carries one row per customer (and
category), and a customer holding a large share of all transactions is
collapsed by map-side partial aggregation before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.coding import income_tier, recode_state
from tessera.operators.ordering import with_position

DEFAULT_CITY = "Campinas"
DEFAULT_YEARS = 5


def recode_states(customers: DataFrame) -> DataFrame:
    """The customer table with three state names recoded to their codes."""
    return customers.withColumn("state", recode_state("state"))


def with_income_tier(customers: DataFrame) -> DataFrame:
    """One row per distinct (customer_id, name, monthly_income) with its tier."""
    return (
        customers.select("customer_id", "name", "monthly_income")
        .distinct()
        .withColumn("tier", income_tier("monthly_income"))
    )


def customers_in_tier(customers: DataFrame, tier: str = "ESTILO") -> DataFrame:
    """Customers of one tier; a null income belongs to no tier."""
    return with_income_tier(customers).where(F.col("tier") == F.lit(tier))


def churn_cohort_rows(customers: DataFrame, city: str = DEFAULT_CITY, years: int = DEFAULT_YEARS) -> DataFrame:
    """Rows of churn-prone customers of ``city`` (spaces trimmed, case
    ignored, accents kept) with tenure strictly above ``years``."""
    same_city = F.upper(F.trim(F.col("city"))) == F.upper(F.trim(F.lit(city)))
    return customers.where(
        (F.col("churn_prone") == F.lit(True)) & (F.col("tenure_years") > F.lit(years)) & same_city
    )


def churn_cohort(customers: DataFrame, city: str = DEFAULT_CITY, years: int = DEFAULT_YEARS) -> DataFrame:
    return (
        churn_cohort_rows(customers, city, years)
        .select("customer_id", "name", "email", "city", "tenure_years", "monthly_income", "preferred_channel")
        .distinct()
    )


def churn_cohort_count(customers: DataFrame, city: str = DEFAULT_CITY, years: int = DEFAULT_YEARS) -> DataFrame:
    """One row: distinct customers in the cohort (0 when empty)."""
    return churn_cohort_rows(customers, city, years).agg(
        F.count_distinct("customer_id").alias("customers")
    )


def cohort_channels(customers: DataFrame, city: str = DEFAULT_CITY, years: int = DEFAULT_YEARS) -> DataFrame:
    """Distinct cohort customers per preferred channel, null as its own group."""
    return (
        churn_cohort_rows(customers, city, years)
        .groupBy("preferred_channel")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )


def cohort_by_income(customers: DataFrame, city: str = DEFAULT_CITY, years: int = DEFAULT_YEARS) -> DataFrame:
    """The cohort by descending income (nulls last), then id, then name."""
    order = [F.desc_nulls_last("monthly_income"), F.asc("customer_id"), F.asc("name")]
    cohort = churn_cohort_rows(customers, city, years).select("customer_id", "name", "monthly_income").distinct()
    return with_position(cohort, order).select(
        F.col("position").cast("int").alias("position"), "customer_id", "name", "monthly_income"
    )


def churn_cohort_by_city(customers: DataFrame, years: int = DEFAULT_YEARS) -> DataFrame:
    """Distinct churn-prone long-tenure customers for every city at once."""
    return (
        customers.where(
            (F.col("churn_prone") == F.lit(True))
            & (F.col("tenure_years") > F.lit(years))
            & F.col("city").isNotNull()
        )
        .groupBy(F.upper(F.trim(F.col("city"))).alias("city_key"))
        .agg(F.count_distinct("customer_id").alias("customers"))
    )


def current_customers(customers: DataFrame) -> DataFrame:
    """One whole row per customer: the version with the most service contacts,
    which only grow; ties go to the first by the other columns."""
    others = [F.asc_nulls_last(c) for c in customers.columns if c not in ("customer_id", "service_contacts")]
    newest = Window.partitionBy("customer_id").orderBy(F.desc("service_contacts"), *others)
    numbered = customers.where("customer_id is not null").withColumn("_n", F.row_number().over(newest))
    return recode_states(numbered.where("_n = 1").drop("_n"))


def customer_profile(customers: DataFrame, customer_id: int) -> DataFrame:
    return (
        customers.where(F.col("customer_id") == F.lit(customer_id))
        .select("customer_id", "satisfaction_index", "service_contacts", "preferred_channel", "email")
        .distinct()
    )


def tier_by_state(customers: DataFrame) -> DataFrame:
    """Distinct customers per (recoded state, tier); nulls form groups."""
    return (
        customers.select(recode_state("state").alias("state"), income_tier("monthly_income").alias("tier"), "customer_id")
        .groupBy("state", "tier")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )


def table_preview(customers: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order, then every other column, nulls first."""
    order = [F.asc_nulls_first(c) for c in customers.columns]
    top = customers.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *customers.columns)


def distinct_customer_keys(customers: DataFrame, n: int = 9944) -> DataFrame:
    """The ``n`` smallest distinct non-null customer ids, ascending."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .orderBy("customer_id")
        .limit(n)
    )


def customer_activity_summary(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Per distinct customer id: transactions, spend, chargebacks, first and
    last event time, and the tier of the greatest non-null income."""
    activity = txns.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(F.when(F.col("txn_type") == "gasto", F.col("amount"))).alias("spend_total"),
        F.sum(F.when(F.col("txn_type") == "estorno", F.col("amount"))).alias("chargeback_total"),
        F.min("event_time").alias("first_ts"),
        F.max("event_time").alias("last_ts"),
    )
    people = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("monthly_income").alias("income"))
    )
    return people.join(activity, "customer_id", "left").select(
        "customer_id",
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        "spend_total",
        "chargeback_total",
        "first_ts",
        "last_ts",
        income_tier("income").alias("tier"),
    )


def dashboard_by_state(txns: DataFrame, customers: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    """Per recoded state: customers, churn-prone customers and the
    transactions of that state's customers. A customer listed under two
    states counts in both."""
    members = (
        customers.where(F.col("customer_id").isNotNull())
        .select(recode_state("state").alias("state"), "customer_id", "churn_prone")
        .groupBy("state", "customer_id")
        .agg(F.max(F.coalesce(F.col("churn_prone"), F.lit(False))).alias("churn"))
    )
    if states is not None:
        members = members.where(F.col("state").isin(list(states)))
    counts = txns.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        members.join(counts, "customer_id", "left")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if("churn").alias("churn_customers"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("transactions"),
        )
    )


def amount_by_category_branch(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Total amount and count per (merchant category, customer branch). A
    customer under two branches counts under both; unknown or null customer
    ids are left out."""
    per_customer = (
        txns.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "merchant_category")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    )
    branches = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "branch").distinct()
    return (
        per_customer.join(branches, "customer_id", "inner")
        .groupBy("merchant_category", "branch")
        .agg(F.sum("amount").alias("total_amount"), F.sum("n").cast("bigint").alias("txn_count"))
    )
