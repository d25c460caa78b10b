"""Cleaning: deduplication, latest-record selection, coercion and validation.

All operators are DataFrame -> DataFrame and stay inside Spark's built-in
expressions (whole-stage codegen, no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.parsing import (
    feedback_label,
    parse_decimal,
    strip_ws,
    yes_no_label,
)

# Documented levels of the subscriber export's text columns.
YES_NO = ["Yes", "No"]
ADDON_LEVELS = ["No", "No internet service", "Yes"]
DOCUMENTED_LEVELS: dict[str, list[str]] = {
    "gender": ["Male", "Female"],
    "Partner": YES_NO,
    "Dependents": YES_NO,
    "PhoneService": YES_NO,
    "MultipleLines": ["No", "No phone service", "Yes"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": ADDON_LEVELS,
    "OnlineBackup": ADDON_LEVELS,
    "DeviceProtection": ADDON_LEVELS,
    "TechSupport": ADDON_LEVELS,
    "StreamingTV": ADDON_LEVELS,
    "StreamingMovies": ADDON_LEVELS,
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": YES_NO,
    "PaymentMethod": ["Bank transfer", "Credit card", "Electronic check", "Mailed check"],
}

# Two-valued columns and the label, mapped to 0/1 with one shared mapping.
BINARY_COLUMNS = ["gender", "Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn"]
BINARY_MAPPING = {"Yes": 1, "Male": 1, "No": 0, "Female": 0}

# Multi-level attributes that are one-hot encoded.
MULTI_LEVEL_COLUMNS = [
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaymentMethod",
]

DRIFT_FEATURES = ["tenure", "MonthlyCharges", "TotalCharges"]


# -- generic -----------------------------------------------------------------

def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop identifier (or any) columns when present; absent names are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key; used where rows sharing a key are identical copies.

    Planned as a hash aggregate with map-side partial aggregation, so copies
    are collapsed before the shuffle.
    """
    return df.dropDuplicates([key])


def latest_per_key(df: DataFrame, key: str, order_col: str, extra_aggs: list[Column] | None = None) -> DataFrame:
    """The row with the greatest ``order_col`` for each ``key`` (plus extra aggregates).

    Uses ``max(struct(order_col, ...))`` instead of a window: it is an ordinary
    partial/final aggregate, so a key with many rows is combined map-side and
    never buffered whole in one task. Ties are broken by the remaining columns,
    which makes the result deterministic.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    aggs = [F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_latest")]
    aggs += extra_aggs or []
    out = df.groupBy(key).agg(*aggs)
    extra_names = [c for c in out.columns if c not in (key, "_latest")]
    return out.select(
        *[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in df.columns],
        *extra_names,
    )


# -- subscriber export ---------------------------------------------------------

def total_charges() -> Column:
    """TotalCharges as a number, or MonthlyCharges where it can't be read."""
    return F.coalesce(parse_decimal(F.col("TotalCharges")), F.col("MonthlyCharges"))


def coerce_total_charges(df: DataFrame) -> DataFrame:
    """Text TotalCharges -> number, filled from MonthlyCharges when unparsable."""
    parsed = parse_decimal(F.col("TotalCharges"))
    return df.select(
        "customerID",
        "updated_at",
        F.col("TotalCharges").alias("raw"),
        parsed.alias("parsed"),
        total_charges().alias("total_charges"),
        parsed.isNull().alias("filled"),
    )


def binary_code(c: Column) -> Column:
    """0/1 code of a two-valued text value; NULL for anything unmapped."""
    out = None
    for text, code in BINARY_MAPPING.items():
        out = (F.when(c == text, F.lit(code)) if out is None else out.when(c == text, F.lit(code)))
    return out


def binary_map(df: DataFrame, columns: list[str] = BINARY_COLUMNS) -> DataFrame:
    """Map two-valued columns to 0/1 and count non-null values left unmapped."""
    mapped = {c: binary_code(F.col(c)).cast("int") for c in columns}
    unmapped = sum(
        (F.when(F.col(c).isNotNull() & mapped[c].isNull(), 1).otherwise(0) for c in columns), F.lit(0)
    )
    return df.select(
        "customerID", "updated_at", *[mapped[c].alias(c) for c in columns], unmapped.cast("int").alias("n_unmapped")
    )


def latest_subscribers(raw: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per customerID: its record with the greatest updated_at."""
    extra = [F.countDistinct("updated_at").alias("n_versions")] if with_versions else None
    return latest_per_key(raw, "customerID", "updated_at", extra)


def invalid_columns(df: DataFrame) -> Column:
    """Sorted names of categorical columns outside their documented levels, plus
    MonthlyCharges when it is missing."""
    checks = [F.when(~F.coalesce(F.col(c).isin(levels), F.lit(False)), F.lit(c))
              for c, levels in DOCUMENTED_LEVELS.items()]
    checks.append(F.when(F.col("MonthlyCharges").isNull(), F.lit("MonthlyCharges")))
    return F.array_sort(F.array_compact(F.array(*checks)))


def clean_subscribers(raw: DataFrame) -> DataFrame:
    """The clean subscriber table: latest record per customer, typed and flagged.

    Columns: customer_id, tenure, monthly_charges, total_charges (coerced),
    churn (strict 0/1), updated_at, n_versions, is_valid, invalid_columns,
    total_charges_raw, plus SeniorCitizen and the raw categorical columns for
    encoding.
    """
    latest = latest_subscribers(raw, with_versions=True)
    bad = invalid_columns(latest)
    return latest.select(
        F.col("customerID").alias("customer_id"),
        F.col("tenure"),
        F.col("MonthlyCharges").alias("monthly_charges"),
        total_charges().alias("total_charges"),
        yes_no_label(F.col("Churn")).cast("int").alias("churn"),
        F.col("updated_at"),
        F.col("n_versions"),
        (F.size(bad) == 0).alias("is_valid"),
        bad.alias("invalid_columns"),
        F.col("TotalCharges").alias("total_charges_raw"),
        *[F.col(c) for c in ["SeniorCitizen"] + list(DOCUMENTED_LEVELS)],
    )


# -- prediction log and feedback ---------------------------------------------

def dedupe_prediction_log(log: DataFrame) -> DataFrame:
    return dedupe_by_key(log, "event_id")


def effective_labels(feedback: DataFrame) -> DataFrame:
    """Per event: the latest valid feedback label and the number of valid feedback rows.

    Labels are read leniently (trimmed, case-insensitive); exact copies count once.
    """
    valid = (feedback.select("feedback_id", "event_id", "received_at", feedback_label(F.col("label")).alias("y"))
             .where(F.col("y").isNotNull())
             .dropDuplicates(["feedback_id"]))
    return valid.groupBy("event_id").agg(
        F.max(F.struct("received_at", "feedback_id", "y")).alias("_last"),
        F.countDistinct("feedback_id").alias("n_feedback"),
    ).select(
        "event_id",
        F.col("_last.y").cast("int").alias("label"),
        F.col("_last.received_at").alias("label_received_at"),
        "n_feedback",
    )


def merge_label_feedback(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Deduplicated log left-joined with each event's effective label.

    Both sides are aggregated by event_id, so the join reuses that hash
    partitioning instead of shuffling again.
    """
    events = dedupe_prediction_log(log)
    labels = effective_labels(feedback)
    return events.join(labels, "event_id", "left").select(
        *[F.col(c) for c in events.columns],
        "label",
        "label_received_at",
        F.coalesce(F.col("n_feedback"), F.lit(0)).cast("long").alias("n_feedback"),
        F.when(F.col("label").isNotNull(), F.col("prediction") == F.col("label")).alias("correct"),
    )


# -- survey answers ----------------------------------------------------------

EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"


def _bad_number(c: str) -> Column:
    v = F.col(c)
    return v.isNull() | F.isnan(v) | (v < 0)


def survey_reasons(df: DataFrame) -> Column:
    """Sorted names of the form rules a submission breaks."""
    email = strip_ws(F.col("email"))
    checks = [
        F.when(F.col("name").isNull() | (strip_ws(F.col("name")) == ""), F.lit("name")),
        F.when(email.isNull() | ~email.rlike(EMAIL_PATTERN), F.lit("email")),
        F.when(_bad_number("tenure"), F.lit("tenure")),
        F.when(_bad_number("monthlyCharges"), F.lit("monthlyCharges")),
        F.when(_bad_number("totalCharges"), F.lit("totalCharges")),
        F.when(F.col("paperlessBilling").isNull() | F.col("noInternetService").isNull(), F.lit("flags")),
    ]
    return F.array_sort(F.array_compact(F.array(*checks)))


def validate_survey(answers: DataFrame) -> DataFrame:
    """One row per distinct submission with its failed checks and validity."""
    distinct = dedupe_by_key(answers, "submission_id")
    reasons = survey_reasons(distinct)
    return distinct.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def survey_features(answers: DataFrame) -> DataFrame:
    """Survey answers mapped onto the eight model features (exact comparisons)."""
    def flag(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    return answers.select(
        "submission_id",
        F.col("tenure").alias("tenure"),
        F.coalesce(F.col("internetService") == "Fiber optic", F.lit(False)).alias("InternetService_Fiber_optic"),
        F.coalesce(F.col("contract") == "Two year", F.lit(False)).alias("Contract_Two_year"),
        F.coalesce(F.col("paymentMethod") == "Electronic check", F.lit(False)).alias("PaymentMethod_Electronic_check"),
        F.when(flag("noInternetService"), 1).otherwise(0).cast("int").alias("No_internet_service"),
        F.col("totalCharges").alias("TotalCharges"),
        F.col("monthlyCharges").alias("MonthlyCharges"),
        F.when(flag("paperlessBilling"), 1).otherwise(0).cast("int").alias("PaperlessBilling"),
    )
