"""The model registry: the published table, and what jobs have registered and promoted since."""

from __future__ import annotations

from collections.abc import Callable, Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.store import Store
from churnlens.sources.tables import read_table


def _current(published: DataFrame, own: DataFrame | None) -> DataFrame:
    return published if own is None else own.unionByName(published.join(own.select("version"), "version", "left_anti"))


def current_registry(spark: SparkSession, data_dir: str, store: Store) -> DataFrame:
    """The published registry and what jobs have registered since; their row of a version is the newer one."""
    return _current(read_table(spark, data_dir, "model_registry"), store.read_latest("model_registry"))


def change_registry(spark: SparkSession, data_dir: str, store: Store, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store ``change`` of the current registry; jobs that change it at the same time all take effect."""
    published = read_table(spark, data_dir, "model_registry")
    return store.update("model_registry", lambda own: change(_current(published, own)))


def served_version(registry: DataFrame, weighted: Container[int]) -> int:
    """The highest Production version among those with weights, which are what scores single records."""
    served = [r.version for r in registry.where("stage = 'Production'").select("version").collect() if r.version in weighted]
    if not served:
        raise ValueError("no version with weights is in stage Production")
    return max(served)


def promote(registry: DataFrame, winner: int) -> DataFrame:
    """The registry with ``winner`` in Production and whatever was there archived."""
    stage = (F.when(F.col("version") == winner, F.lit("Production"))
             .when(F.col("stage") == "Production", F.lit("Archived")).otherwise(F.col("stage")))
    return registry.withColumn("_stage", stage).withColumn(
        "stage_updated_at", F.when(F.col("_stage") != F.col("stage"), F.current_timestamp())
        .otherwise(F.col("stage_updated_at"))).withColumn("stage", F.col("_stage")).drop("_stage")
