"""Do callers send the features that training would derive for the same customer?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.parsing import parse_decimal
from churnlens.operators.features import model_features
from churnlens.sources.tables import MODEL_FEATURES, read_table


def record_periods(records: DataFrame) -> DataFrame:
    """Each version of a customer's record with the period it was valid in: from ``since`` until before ``until``.

    Rows with one customer and time count as one record, the greatest by its other columns.
    """
    others = [c for c in records.columns if c not in ("customerID", "updated_at")]
    versions = (records.where(F.col("customerID").isNotNull() & F.col("updated_at").isNotNull())
                .groupBy("customerID", "updated_at").agg(F.max(F.struct(*others)).alias("record")))
    later = F.lead("updated_at").over(Window.partitionBy("customerID").orderBy("updated_at"))
    return versions.select(F.col("customerID").alias("customer_id"), F.col("updated_at").alias("since"),
                           later.alias("until"), "record.*")


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served features against those of the subscriber record that was valid at scoring time, per feature.

    A record's period ends where the next one begins, so an event joins one
    record at most, and later changes to the customer never reach it.
    """
    events = (read_table(spark, data_dir, "prediction_log").where(F.col("customer_id").isNotNull())
              .select("event_id", "customer_id", "ts", *MODEL_FEATURES).distinct()
              .select("customer_id", "ts", *[F.col(f).cast("double").alias(f"served_{f}") for f in MODEL_FEATURES]))
    records = record_periods(read_table(spark, data_dir, "subscriber_records").select(
        "customerID", "updated_at", "tenure", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
        "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaymentMethod", "PaperlessBilling",
        "MonthlyCharges", "TotalCharges"))
    expected = records.withColumn(
        "TotalCharges", F.coalesce(parse_decimal(F.col("TotalCharges")), F.col("MonthlyCharges"))
    ).select("customer_id", "since", "until", *model_features())
    matched = events.join(expected, "customer_id").where(
        (F.col("since") <= F.col("ts")) & (F.col("until").isNull() | (F.col("ts") < F.col("until"))))
    figures = [F.count(F.lit(1)).alias("n_matched")]
    for f in MODEL_FEATURES:
        served, wanted = F.col(f"served_{f}"), F.col(f).cast("double")
        both = served.isNotNull() & wanted.isNotNull() & ~F.isnan(served) & ~F.isnan(wanted)
        figures += [F.struct(F.lit(f).alias("feature"), F.count_if(both).alias("n_compared"),
                             F.count_if(both & (served != wanted)).alias("n_different"),
                             F.avg(F.when(both, served)).alias("mean_served"),
                             F.avg(F.when(both, wanted)).alias("mean_expected")).alias(f"of_{f}")]
    return matched.agg(*figures).select(
        "n_matched", F.explode(F.array(*[f"of_{f}" for f in MODEL_FEATURES])).alias("f")
    ).select("f.feature", "n_matched", "f.n_compared", "f.n_different", "f.mean_served", "f.mean_expected")
