"""Declared schemas of every input. Reading with a schema skips the inference
pass over the data and fixes the types (a tax id stays text, so leading
zeros survive; an event time stays text until it is parsed)."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The payload of one landed card transaction (one JSON line).
TRANSACTION_PAYLOAD = _schema(
    ("transaction_id", S),
    ("customer_id", L),
    ("ts", S),
    ("merchant_name", S),
    ("merchant_category", S),
    ("amount", D),
    ("installments", L),
    ("card_brand", S),
    ("card_bin", L),
    ("cardholder", S),
    ("card_expiry", S),
    ("currency", S),
    ("txn_type", S),
)
PAYLOAD_COLUMNS = tuple(TRANSACTION_PAYLOAD.fieldNames())

# A landed row: payload plus the landing file and its arrival time.
LANDING = T.StructType(
    list(TRANSACTION_PAYLOAD.fields) + [T.StructField("file_name", S), T.StructField("landed_at", TS)]
)
LANDING_COLUMNS = tuple(LANDING.fieldNames())

# The typed transaction table: the event time parsed, the file kept.
TRANSACTION_TABLE = _schema(
    ("transaction_id", S),
    ("customer_id", L),
    ("ts", TS),
    ("merchant_name", S),
    ("merchant_category", S),
    ("amount", D),
    ("installments", L),
    ("card_brand", S),
    ("card_bin", L),
    ("cardholder", S),
    ("card_expiry", S),
    ("currency", S),
    ("txn_type", S),
    ("file_name", S),
)

CUSTOMERS = _schema(
    ("customer_id", L),
    ("name", S),
    ("email", S),
    ("state", S),
    ("city", S),
    ("branch", S),
    ("monthly_income", D),
    ("tenure_years", I),
    ("churn_prone", B),
    ("preferred_channel", S),
    ("satisfaction_index", I),
    ("service_contacts", I),
)
CUSTOMER_COLUMNS = tuple(CUSTOMERS.fieldNames())

MERCHANTS = _schema(("merchant_name", S), ("merchant_category", S))

CARD_BINS = _schema(("card_brand", S), ("card_bin", L), ("product", S))

# The provider registry as exported: accepted plans are JSON text.
DOCTORS_RAW = _schema(
    ("doctor_id", L),
    ("name", S),
    ("specialty", S),
    ("address", S),
    ("district", S),
    ("accepted_plans", S),
    ("latitude", D),
    ("longitude", D),
)
DOCTORS = T.StructType(
    [
        f if f.name != "accepted_plans" else T.StructField("accepted_plans", T.ArrayType(S, True))
        for f in DOCTORS_RAW.fields
    ]
)
DOCTOR_COLUMNS = tuple(DOCTORS.fieldNames())

PATIENTS = _schema(("tax_id", S), ("name", S), ("address", S), ("plan", S))
MEMBER_COLUMNS = ("tax_id", "name", "address", "plan")

GEO_PLACES = _schema(("place_id", L), ("address", S), ("latitude", D), ("longitude", D))

SEARCH_REQUESTS = _schema(("request_id", L), ("received_at", TS), ("tax_id", S), ("message", S))

PLACE_DISTRICTS = _schema(("place_id", L), ("district", S))

# Input name -> declared schema, for loading a folder of tables.
TABLES: dict[str, T.StructType] = {
    "txn_landing": LANDING,
    "bank_customers": CUSTOMERS,
    "merchants": MERCHANTS,
    "card_bins": CARD_BINS,
    "doctors": DOCTORS_RAW,
    "patients": PATIENTS,
    "geo_places": GEO_PLACES,
    "place_districts": PLACE_DISTRICTS,
    "search_requests": SEARCH_REQUESTS,
}
