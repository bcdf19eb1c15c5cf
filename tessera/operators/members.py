"""Health-plan members: tax-id normalisation, lookup and geocoding.

Geocoding is an equi-join on a normalised address key against a gazetteer
table (no network call per row). The gazetteer is first reduced to one place
per key (the lowest ``place_id``) with a hash aggregate, so an address that
appears many times in either table never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import address_key, address_key_sql, normalise_tax_id


def normalise_members(patients: DataFrame) -> DataFrame:
    """The member table: one row per input row, tax id as 11-digit text (or
    null), other columns unchanged."""
    return patients.select(normalise_tax_id("tax_id").alias("tax_id"), "name", "address", "plan")


def valid_lookup_id(tax_id: str | None) -> str | None:
    """The normalised form of a looked-up id, or None when the argument is
    null, blank, '0' or has no 1 to 11 digits."""
    if tax_id is None or tax_id.strip(" \t\r\n") in ("", "0"):
        return None
    digits = "".join(ch for ch in tax_id if "0" <= ch <= "9")
    if not 1 <= len(digits) <= 11:
        return None
    return digits.rjust(11, "0")


def member_lookup(members: DataFrame, tax_id: str | None) -> DataFrame:
    """Name, tax id, address and plan of every member row with that id;
    empty (no error) for a missing or malformed id."""
    wanted = valid_lookup_id(tax_id)
    if wanted is None:
        return members.select("name", "tax_id", "address", "plan").limit(0)
    return members.where(F.col("tax_id") == F.lit(wanted)).select("name", "tax_id", "address", "plan")


def places_by_key(places: DataFrame) -> DataFrame:
    """One gazetteer entry per normalised address: the lowest place id."""
    return (
        places.where(F.col("address").isNotNull())
        .groupBy(address_key("address").alias("addr_key"))
        .agg(F.min(F.struct("place_id", "latitude", "longitude")).alias("p"))
        .select("addr_key", F.col("p.place_id").alias("place_id"),
                F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"))
    )


def geocode(df: DataFrame, address_col: str, places: DataFrame) -> DataFrame:
    """``df`` with ``place_id``, ``latitude`` and ``longitude`` of its address
    (nulls when the gazetteer has no entry)."""
    keyed = df.withColumn("addr_key", address_key(address_col))
    return keyed.join(places_by_key(places), "addr_key", "left").drop("addr_key")


def geocode_addresses(patients: DataFrame, places: DataFrame) -> DataFrame:
    """Every member row with its place and a location struct (two nulls when
    unmatched)."""
    return geocode(patients.select("tax_id", "address"), "address", places).select(
        "tax_id",
        "address",
        "place_id",
        F.struct(F.col("latitude").alias("latitude"), F.col("longitude").alias("longitude")).alias("location"),
    )


def locatable_members(patients: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct (tax_id, address, plan) with a normalised id and non-null,
    non-zero coordinates: the members a search can start from."""
    members = normalise_members(patients).where(F.col("tax_id").isNotNull()).select("tax_id", "address", "plan").distinct()
    located = geocode(members, "address", places)
    usable = (
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & (F.col("latitude") != 0) & (F.col("longitude") != 0)
    )
    return located.where(usable).select("tax_id", "address", "plan", "latitude", "longitude")


def register_sql_member_lookup(spark: SparkSession, members_view: str, name: str = "member_lookup_sql") -> str:
    """Register ``name(tax_id STRING)`` as a SQL table function returning the
    member rows of that id; an invalid id gives no rows and no error."""
    digits = f"regexp_replace({name}.tax_id, '[^0-9]', '')"
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(tax_id STRING)
        RETURNS TABLE (name STRING, tax_id STRING, address STRING, plan STRING)
        RETURN
        SELECT m.name, m.tax_id, m.address, m.plan FROM {members_view} AS m
        WHERE {name}.tax_id IS NOT NULL
          AND trim(BOTH ' \\t\\r\\n' FROM {name}.tax_id) NOT IN ('', '0')
          AND length({digits}) BETWEEN 1 AND 11
          AND m.tax_id = lpad({digits}, 11, '0')
        """
    )
    return name


def register_sql_geocode_address(spark: SparkSession, places: DataFrame, name: str = "geocode_address") -> str:
    """Register ``name(address STRING)`` as a SQL function that gives the latitude
    and longitude of an address, both null if the gazetteer has no entry. Called
    for a table of addresses, it is planned as one join with the gazetteer."""
    places_by_key(places).createOrReplaceTempView(f"{name}_places")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(address STRING)
        RETURNS STRUCT<latitude: DOUBLE, longitude: DOUBLE>
        RETURN coalesce(
            (SELECT any_value(struct(latitude, longitude)) FROM {name}_places WHERE addr_key = {address_key_sql(f"{name}.address")}),
            struct(CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude))
        """
    )
    return name
