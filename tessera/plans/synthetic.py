"""Synthetic transaction job: as many seeded transactions as the landed
table holds, for the customers, merchants and bank id numbers of a folder
of tables, written as landing files and returned as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.timefmt import parse_event_time
from tessera.operators.quality import fault_recall, with_faults
from tessera.operators.synthetic import CHANGES, inject_changes, synthesize_transactions
from tessera.plans.cards import transactions
from tessera.sources.readers import load_table
from tessera.sources.sinks import replace_table, write_json_files
from tessera.sources.storage import run_path

GENERATED = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("installments", T.LongType()),
        T.StructField("card_brand", T.StringType()),
        T.StructField("card_bin", T.LongType()),
        T.StructField("cardholder", T.StringType()),
        T.StructField("card_expiry", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("fault_kind", T.StringType()),
    ]
)
SEED = 42
ROWS_PER_FILE = 500_000


def transaction_generation(spark: SparkSession, folder: str) -> DataFrame:
    n = load_table(spark, folder, "txn_landing").count()
    rows = synthesize_transactions(
        load_table(spark, folder, "bank_customers"),
        load_table(spark, folder, "merchants"),
        load_table(spark, folder, "card_bins"),
        n,
        SEED,
    )
    target = run_path(spark, "generated")
    write_json_files(rows, target, rows_per_file=ROWS_PER_FILE, mode="overwrite")
    return (
        spark.read.schema(GENERATED)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .json(target)
    )


def fault_audit_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Known changes planted in the sound purchases of the landed table, written with
    the name of their change, and how many of each the fault audit flags."""
    bins = load_table(spark, folder, "card_bins")
    sound = with_faults(transactions(spark, folder), bins).where((F.size("faults") == 0) & (F.col("txn_type") == "gasto"))
    changed = inject_changes(sound.drop("faults", "event_time"), bins, seed=SEED)
    stored = replace_table(changed, run_path(spark, "transactions_changed"))
    return fault_recall(stored.withColumn("event_time", parse_event_time("ts")), bins, CHANGES)
