"""Data-quality measures of a table under monitoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.ranking import exact_quantiles


def is_missing(field: T.StructField) -> Column:
    """Missing cell: NULL, NaN, +/-infinity or the empty string (by column type)."""
    c = F.col(field.name)
    t = field.dataType
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    if isinstance(t, T.StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def missing_values(df: DataFrame) -> DataFrame:
    """Missing cells per column plus a total row (column NULL), with row and column counts.

    One aggregate pass over the table; the per-column results are unpivoted
    from that single row.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(is_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)])
    n_cols = len(fields)
    per_column = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"_m{i}").alias("missing"))
                           for i, f in enumerate(fields)])
    total = sum((F.col(f"_m{i}") for i in range(n_cols)), F.lit(0))
    rows = counts.select(
        "_rows",
        F.concat(per_column, F.array(F.struct(F.lit(None).cast("string").alias("column"),
                                              total.alias("missing")))).alias("_r"),
    ).select("_rows", F.explode("_r").alias("r"))
    denom = F.when(F.col("r.column").isNull(), F.col("_rows") * F.lit(n_cols)).otherwise(F.col("_rows"))
    return rows.select(
        F.col("r.column").alias("column"),
        F.col("r.missing").cast("long").alias("missing"),
        F.try_divide(F.col("r.missing").cast("double"), denom.cast("double")).alias("share"),
        F.col("_rows").cast("long").alias("n_rows"),
        F.lit(n_cols).cast("long").alias("n_columns"),
    )


def range_outliers(long: DataFrame) -> DataFrame:
    """Per feature of a long (feature, value) sample: n, min, quartiles, max and
    the counts beyond 1.5 interquartile ranges."""
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max")).join(
        exact_quantiles(counts, "feature", "value", "n", [0.25, 0.5, 0.75]).withColumnRenamed("quantiles", "_q"), "feature")
    fences = summary.select(
        "feature", "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"), "max")
    iqr = F.col("q3") - F.col("q1")
    flagged = long.join(F.broadcast(fences.select("feature", "q1", "q3")), "feature").groupBy("feature").agg(
        F.count_if(F.col("value") < F.col("q1") - 1.5 * iqr).alias("n_low"),
        F.count_if(F.col("value") > F.col("q3") + 1.5 * iqr).alias("n_high"))
    return fences.join(flagged, "feature").select(
        "feature", "n", "min", "q1", "median", "q3", "max", "n_low", "n_high")
