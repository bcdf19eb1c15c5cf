"""Seeded synthetic card transactions, drawn in parallel.

Every random value of row ``i`` is a function of ``(seed, i, draw number)``
through ``xxhash64``, so the same seed gives the same rows however the work
is partitioned. Rows start from ``spark.range(n)``; customers, merchants and
bank id numbers are chosen by drawing an index into each table, numbered
with a distributed sort (no single-task window), and joined back.

Row kinds are exclusive: ordinary 4/7, chargeback 2/7 (``estorno``, amount
negated) and faulty 1/7 (exactly one field broken, named in ``fault_kind``).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.timefmt import as_timestamp, ntz_literal
from tessera.operators.joins import broadcast_if_source_small
from tessera.operators.ordering import dense_index

# Amount multipliers by card brand and merchant category (others: 1).
BRAND_FACTORS = {"Mastercard": 0.95, "Visa": 1.0, "Amex": 1.25, "Elo": 0.9}
CATEGORY_FACTORS = {"restaurants": 1.4, "retail": 2.0, "drugstore_and_aesthetics": 1.0, "movies": 0.8}

# Relative frequency of each hour of the day, hours 0 to 23 (sum 146).
HOUR_WEIGHTS = (4, 3, 2, 2, 2, 2, 3, 4, 5, 6, 7, 8, 9, 9, 7, 6, 5, 7, 9, 11, 12, 12, 6, 5)

# Installments 1, 2 and 3, weighted 7:1:1.
INSTALLMENT_WEIGHTS = (7, 1, 1)

HISTORY_DAYS = 731
AMOUNT_MEAN, AMOUNT_SD, AMOUNT_JITTER = 100.0, 50.0, 20

# The seven single-field faults, equally likely.
FAULT_KINDS = (
    "future_time",
    "missing_merchant",
    "negated_amount",
    "zero_installments",
    "unknown_brand",
    "foreign_bin",
    "missing_cardholder",
)
UNKNOWN_BRAND = "UCB"

# Small name and currency lists for cardholders and currencies.
FIRST_NAMES = ("Ana", "Bruno", "Carla", "Diego", "Elisa", "Fabio", "Gabriela", "Heitor", "Isabel", "Joao",
               "Karina", "Lucas", "Marina", "Nuno", "Olivia", "Paulo", "Renata", "Sergio", "Tatiana", "Vitor")
LAST_NAMES = ("Almeida", "Barbosa", "Cardoso", "Duarte", "Esteves", "Ferreira", "Gomes", "Hora", "Lima",
              "Moreira", "Nunes", "Oliveira", "Pereira", "Queiroz", "Ribeiro", "Santos", "Teixeira", "Vieira")
CURRENCIES = ("BRL", "USD", "EUR", "GBP", "ARS", "JPY", "CHF", "CAD")


def uniform(seed: int, draw: int, key: str = "id") -> Column:
    """A uniform double in [0, 1) for each row's ``key``, fixed by (seed, key, draw)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.lit(draw)), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def pick(u: Column, count: Column | int) -> Column:
    """An integer uniform over 0 .. count-1."""
    n = F.lit(count) if isinstance(count, int) else count
    return F.least(F.floor(u * n), n - 1).cast("bigint")


def weighted(u: Column, weights: tuple[int, ...], values: tuple | None = None) -> Column:
    """A value drawn with the given integer weights (values default to 0..)."""
    values = values if values is not None else tuple(range(len(weights)))
    total = sum(weights)
    ticket = F.floor(u * total)
    expr = None
    running = 0
    for value, weight in zip(values, weights):
        running += weight
        expr = (F.when if expr is None else expr.when)(ticket < running, F.lit(value))
    return expr


def _factor(col: str, table: dict[str, float]) -> Column:
    expr = None
    for key, value in table.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == key, F.lit(value))
    return expr.otherwise(F.lit(1.0))


def _uuid(seed: int) -> Column:
    """Random (version 4 layout) UUID text from two 64-bit draws."""
    a = F.lower(F.lpad(F.hex(F.xxhash64(F.lit(seed), F.col("id"), F.lit(1001))), 16, "0"))
    b = F.lower(F.lpad(F.hex(F.xxhash64(F.lit(seed), F.col("id"), F.lit(1002))), 16, "0"))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(b, 1, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(a, 1, 8),
        F.substring(a, 9, 4),
        F.concat(F.lit("4"), F.substring(a, 14, 3)),
        F.concat(variant, F.substring(b, 2, 3)),
        F.substring(b, 5, 12),
    )


# The field that each planted fault breaks, equally likely.
BREAKABLE_FIELDS = ("ts", "merchant_name", "amount", "installments", "card_brand", "card_bin", "cardholder")
CHARGEBACK = "chargeback"
UNCHANGED = "none"
CHANGES = (*BREAKABLE_FIELDS, CHARGEBACK, UNCHANGED)


def inject_changes(
    txns: DataFrame, card_bins: DataFrame, chargeback_rate: float = 2 / 7, fault_rate: float = 1 / 7, seed: int = 42
) -> DataFrame:
    """Landed transactions with some turned into chargebacks and one field broken in
    others, named in ``change``. Either rate may be 0.

    What happens to a transaction depends on ``seed`` and its id alone, so any
    order or partitioning, and any other rows beside it, give the same result."""
    draw = lambda n: uniform(seed, n, "transaction_id")
    broken = F.element_at(F.array(*map(F.lit, BREAKABLE_FIELDS)), pick(draw(2), len(BREAKABLE_FIELDS)).cast("int") + 1)
    share = draw(1)
    change = F.when(share < chargeback_rate, CHARGEBACK).when(share < chargeback_rate + fault_rate, broken).otherwise(UNCHANGED)
    late = F.timestamp_add("MINUTE", (pick(draw(3), 5) + 1) * 60 + pick(draw(4), 31), F.col("landed_at"))
    # one array of each brand's numbers: a uniform brand, then a uniform number of it
    brands = card_bins.groupBy("card_brand").agg(F.sort_array(F.collect_set("card_bin")).alias("bins"))
    brands = brands.agg(F.sort_array(F.collect_list(F.struct("card_brand", "bins"))).alias("brands")).scalar()
    brand = F.get(brands, pick(draw(5), F.size(brands)).cast("int"))["bins"]
    values = {
        "ts": F.date_format(late, "yyyy-MM-dd HH:mm:ss.SSSSSS"),
        "merchant_name": F.lit(None).cast("string"),
        "amount": -F.col("amount"),
        "installments": F.lit(0).cast("bigint"),
        "card_brand": F.lit(UNKNOWN_BRAND),
        "card_bin": F.get(brand, pick(draw(6), F.size(brand)).cast("int")),
        "cardholder": F.lit(None).cast("string"),
    }
    named = txns.withColumn("change", change)
    chargeback = F.col("change") == CHARGEBACK
    new = {c: F.when(F.col("change") == c, v).otherwise(F.col(c)) for c, v in values.items()}
    new["amount"] = F.when(chargeback | (F.col("change") == "amount"), values["amount"]).otherwise(F.col("amount"))
    new["txn_type"] = F.when(chargeback, "estorno").otherwise(F.col("txn_type"))
    return named.withColumns(new)


def _indexed(df: DataFrame, order: list[str], name: str) -> DataFrame:
    return dense_index(df, [F.col(c) for c in order], name)


def synthesize_transactions(
    customers: DataFrame,
    merchants: DataFrame,
    card_bins: DataFrame,
    n: int,
    seed: int = 42,
    as_of=dt.datetime(2025, 12, 31, 12, 0, 0),
    partitions: int | None = None,
) -> DataFrame:
    """Exactly ``n`` seeded transactions with valid keys, chargebacks and
    single-field faults. Columns follow the landing payload with ``ts`` as a
    timestamp, plus ``fault_kind``."""
    spark: SparkSession = customers.sparkSession
    as_of = as_timestamp(as_of)
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)

    people = _indexed(customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct(),
                      ["customer_id"], "_ci")
    brands = _indexed(card_bins.select("card_brand").distinct(), ["card_brand"], "_bi")
    categories = _indexed(merchants.select("merchant_category").distinct(), ["merchant_category"], "_gi")
    by_category = Window.partitionBy("merchant_category").orderBy("merchant_name")
    shops = merchants.select(
        "merchant_category", "merchant_name",
        (F.row_number().over(by_category) - 1).alias("_mi"),
        F.count(F.lit(1)).over(Window.partitionBy("merchant_category")).alias("_mn"),
    )
    by_brand = Window.partitionBy("card_brand").orderBy("card_bin")
    bins = card_bins.select(
        "card_brand", "card_bin",
        (F.row_number().over(by_brand) - 1).alias("_ni"),
        F.count(F.lit(1)).over(Window.partitionBy("card_brand")).alias("_nn"),
    )
    all_bins = _indexed(card_bins.select("card_bin").distinct(), ["card_bin"], "_ai")
    n_people = people.count()
    n_brands, n_categories, n_all_bins = brands.count(), categories.count(), all_bins.count()

    kind_ticket = pick(uniform(seed, 0), 7)
    kind = F.when(kind_ticket < 4, F.lit("ordinary")).when(kind_ticket < 6, F.lit("chargeback")).otherwise("faulty")
    drawn = rows.select(
        "id",
        kind.alias("_kind"),
        F.when(kind == "faulty", F.element_at(F.array(*[F.lit(k) for k in FAULT_KINDS]), pick(uniform(seed, 1), 7).cast("int") + 1)).alias("fault_kind"),
        pick(uniform(seed, 2), n_people).alias("_ci"),
        pick(uniform(seed, 3), n_brands).alias("_bi"),
        pick(uniform(seed, 4), n_categories).alias("_gi"),
        uniform(seed, 5).alias("_u_shop"),
        uniform(seed, 6).alias("_u_bin"),
        pick(uniform(seed, 7), n_all_bins).alias("_ai"),
        weighted(uniform(seed, 8), INSTALLMENT_WEIGHTS, (1, 2, 3)).cast("bigint").alias("_installments"),
        pick(uniform(seed, 9), HISTORY_DAYS).alias("_day_back"),
        weighted(uniform(seed, 10), HOUR_WEIGHTS).alias("_hour"),
        pick(uniform(seed, 11), 60).alias("_minute"),
        pick(uniform(seed, 12), 60).alias("_second"),
        pick(uniform(seed, 13), 1_000_000).alias("_micro"),
        (F.lit(AMOUNT_MEAN) + F.lit(AMOUNT_SD) * F.sqrt(-2.0 * F.log(1.0 - uniform(seed, 14)))
         * F.cos(2.0 * math.pi * uniform(seed, 15))
         + (pick(uniform(seed, 16), 2 * AMOUNT_JITTER + 1) - AMOUNT_JITTER)).alias("_base"),
        (pick(uniform(seed, 17), 5) + 1).alias("_late_hours"),
        pick(uniform(seed, 18), 31).alias("_late_minutes"),
        F.concat_ws(" ", F.element_at(F.array(*[F.lit(x) for x in FIRST_NAMES]), pick(uniform(seed, 19), len(FIRST_NAMES)).cast("int") + 1),
                    F.element_at(F.array(*[F.lit(x) for x in LAST_NAMES]), pick(uniform(seed, 20), len(LAST_NAMES)).cast("int") + 1)).alias("_holder"),
        F.format_string("%02d/%02d", pick(uniform(seed, 21), 12) + 1,
                        (pick(uniform(seed, 22), 5) + 1 + as_of.year) % 100).alias("card_expiry"),
        F.element_at(F.array(*[F.lit(x) for x in CURRENCIES]), pick(uniform(seed, 23), len(CURRENCIES)).cast("int") + 1).alias("currency"),
        _uuid(seed).alias("transaction_id"),
    )
    joined = (
        drawn.join(people, "_ci")
        .join(broadcast_if_source_small(brands, card_bins), "_bi")
        .join(broadcast_if_source_small(categories, merchants), "_gi")
        .join(broadcast_if_source_small(all_bins.select("_ai", F.col("card_bin").alias("_any_bin")), card_bins), "_ai")
    )
    joined = joined.join(
        broadcast_if_source_small(shops.select("merchant_category", "_mn").distinct(), merchants), "merchant_category"
    ).withColumn("_mi", pick(F.col("_u_shop"), F.col("_mn")))
    joined = joined.join(broadcast_if_source_small(shops.select("merchant_category", "_mi", "merchant_name"), merchants), ["merchant_category", "_mi"])
    joined = joined.join(
        broadcast_if_source_small(bins.select("card_brand", "_nn").distinct(), card_bins), "card_brand"
    ).withColumn("_ni", pick(F.col("_u_bin"), F.col("_nn")))
    joined = joined.join(broadcast_if_source_small(bins.select("card_brand", "_ni", "card_bin"), card_bins), ["card_brand", "_ni"])

    event_day = F.date_sub(F.lit(as_of.date()), F.col("_day_back").cast("int"))
    ts = F.make_timestamp_ntz(
        F.year(event_day), F.month(event_day), F.dayofmonth(event_day), F.col("_hour"), F.col("_minute"),
        (F.col("_second") + F.col("_micro") / F.lit(1_000_000)).cast("decimal(8,6)"),
    )
    late = F.timestamp_add("MINUTE", F.col("_late_hours") * 60 + F.col("_late_minutes"), ntz_literal(as_of))
    amount = F.col("_base") * _factor("card_brand", BRAND_FACTORS) * _factor("merchant_category", CATEGORY_FACTORS)
    fault = F.col("fault_kind")
    chargeback = F.col("_kind") == "chargeback"
    return joined.select(
        "transaction_id",
        "customer_id",
        F.when(fault == "future_time", late).otherwise(ts).alias("ts"),
        F.when(fault == "missing_merchant", F.lit(None).cast("string")).otherwise(F.col("merchant_name")).alias("merchant_name"),
        "merchant_category",
        F.when(chargeback | (fault == "negated_amount"), -amount).otherwise(amount).alias("amount"),
        F.when(fault == "zero_installments", F.lit(0).cast("bigint")).otherwise(F.col("_installments")).alias("installments"),
        F.when(fault == "unknown_brand", F.lit(UNKNOWN_BRAND)).otherwise(F.col("card_brand")).alias("card_brand"),
        F.when(fault == "foreign_bin", F.col("_any_bin")).otherwise(F.col("card_bin")).alias("card_bin"),
        F.when(fault == "missing_cardholder", F.lit(None).cast("string")).otherwise(F.col("_holder")).alias("cardholder"),
        "card_expiry",
        "currency",
        F.when(chargeback, F.lit("estorno")).otherwise(F.lit("gasto")).alias("txn_type"),
        "fault_kind",
    )
