"""Every version of each subscriber record with its period of validity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.sources.store import Store
from churnlens.sources.tables import read_table

KEYS = ["customerID", "updated_at"]
LISTED = ["tenure", "MonthlyCharges", "TotalCharges", "Contract", "Churn"]


def versions(records: DataFrame) -> DataFrame:
    """``records`` that differ from their customer's record before, with version_no, valid_from, valid_to and changed_columns.

    Periods follow each other without gaps; the last has no end.
    """
    values = sorted(c for c in records.columns if c not in KEYS)
    customer = Window.partitionBy("customerID").orderBy("updated_at")
    before = records.withColumn("_before", F.lag(F.struct(*values)).over(customer)).withColumn("_first", F.row_number().over(customer) == 1)
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values]
    changed = F.when(F.col("_first"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    kept = before.withColumn("changed_columns", changed).where(F.col("_first") | (F.size("changed_columns") > 0))
    return kept.select(
        "customerID", F.row_number().over(customer).alias("version_no"), F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(customer).alias("valid_to"), "changed_columns", *[c for c in records.columns if c not in KEYS])


def load_export(store: Store, export: DataFrame) -> DataFrame:
    """Merge ``export`` into the stored records, and return and store the history of all.

    All distinct records are kept, also those that open no version: a late record between two equal ones makes
    the second a version. So the history doesn't depend on the order or number of loads.
    """
    records = store.update("subscriber_records_seen", lambda seen: (export if seen is None else seen.unionByName(export)).distinct())
    return store.replace("subscriber_history", versions(records))


def as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The subscriber table as it was at ``time``: each customer's version that was valid then."""
    now = F.lit(time)
    return history.where((F.col("valid_from") <= now) & (F.col("valid_to").isNull() | (F.col("valid_to") > now)))


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subscriber export into the history table and return its main columns."""
    history = load_export(Store.for_dataset(spark, data_dir), read_table(spark, data_dir, "subscriber_records"))
    return history.select("customerID", "version_no", "valid_from", "valid_to", "changed_columns", *LISTED)
