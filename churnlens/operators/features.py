"""Encoding, correlation-based selection and scaling of the subscriber table.

Fitting reads only small statistics to the driver (level lists, one
correlation per column, one mean and deviation per column); transforming is a
single projection over the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.clean import BINARY_COLUMNS, DOCUMENTED_LEVELS, MULTI_LEVEL_COLUMNS, binary_code

MAX_LEVELS = 10_000  # distinct values per encoded column that may be fitted
LABEL_ENCODED_COLUMNS = ["gender", "Partner", "Dependents", "PhoneService", "PaperlessBilling"]
NUMERIC_COLUMNS = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
CORRELATION_THRESHOLD = 0.18
LABEL = "Churn"


def normalize_name(name: str) -> str:
    return name.strip().replace(" ", "_")


def fit_levels(df: DataFrame, columns: list[str], fill_null: str | None = None) -> dict[str, list[str]]:
    """Sorted (code point order) distinct values per column, in one aggregate pass."""
    def values(c: str) -> Column:
        v = F.col(c) if fill_null is None else F.coalesce(F.col(c), F.lit(fill_null))
        return F.array_sort(F.collect_set(v))

    sizes = df.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()
    too_many = [c for c in columns if sizes[c] > MAX_LEVELS]
    if too_many:
        raise ValueError(f"too many distinct values to encode in {too_many}")
    row = df.agg(*[values(c).alias(c) for c in columns]).first()
    return {c: sorted(row[c]) for c in columns}


def one_hot_names(levels: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """(indicator, column, level) for every level but the first of each column."""
    return [(f"{c}_{lv}", c, lv) for c in levels for lv in levels[c][1:]]


def one_hot_columns(levels: dict[str, list[str]]) -> list[Column]:
    """Boolean indicator columns; NULL inputs give false."""
    return [F.coalesce(F.col(c) == F.lit(lv), F.lit(False)).alias(name) for name, c, lv in one_hot_names(levels)]


def merged_indicator_names(names: list[str]) -> tuple[list[str], list[str]]:
    """Indicators folded into No_internet_service and No_phone_service."""
    internet = [n for n in names if "No internet service" in n or n == "InternetService_No"]
    phone = [n for n in names if n == "MultipleLines_No phone service"]
    return internet, phone


def merge_service_columns(names: list[str]) -> tuple[list[Column], list[str]]:
    """(the two integer flags, the indicator names they replace)."""
    internet, phone = merged_indicator_names(names)

    def any_of(cols: list[str]) -> Column:
        if not cols:
            return F.lit(0)
        return F.greatest(*[F.col(f"`{c}`").cast("int") for c in cols], F.lit(0))

    return [any_of(internet).cast("int").alias("No_internet_service"),
            any_of(phone).cast("int").alias("No_phone_service")], internet + phone


def label_codes(levels: dict[str, list[str]]) -> list[Column]:
    """0-based position of each (null-filled) value among its column's sorted values."""
    out = []
    for c, values in levels.items():
        arr = F.array(*[F.lit(v) for v in values])
        out.append((F.array_position(arr, F.coalesce(F.col(c), F.lit("nan"))) - 1).cast("int").alias(c))
    return out


@dataclass
class Encoding:
    """Fitted encoding of the subscriber table: one-hot level lists."""

    levels: dict[str, list[str]]
    indicator_names: list[str] = field(default_factory=list)

    @classmethod
    def fit(cls, subscribers: DataFrame) -> "Encoding":
        levels = fit_levels(subscribers, MULTI_LEVEL_COLUMNS)
        return cls(levels, [n for n, _, _ in one_hot_names(levels)])

    def encode(self, subscribers: DataFrame, keep: list[str]) -> DataFrame:
        """Encoded wide table: ``keep`` columns, binary codes, merged one-hot
        indicators (0/1), numerics and the label, names normalised."""
        onehot = subscribers.select(*keep, *[binary_code(F.col(c)).cast("int").alias(c) for c in BINARY_COLUMNS
                                             if c != LABEL],
                                    F.col("SeniorCitizen").cast("double").alias("SeniorCitizen"),
                                    F.col("tenure").cast("double").alias("tenure"),
                                    F.col("MonthlyCharges").cast("double").alias("MonthlyCharges"),
                                    F.col("TotalCharges").cast("double").alias("TotalCharges"),
                                    *one_hot_columns(self.levels), F.col(LABEL).alias(LABEL))
        flags, dropped = merge_service_columns(self.indicator_names)
        kept = [n for n in self.indicator_names if n not in dropped]
        return onehot.select(
            *keep,
            *[F.col(c) for c in BINARY_COLUMNS if c != LABEL],
            *[F.col(c) for c in NUMERIC_COLUMNS],
            *[F.col(f"`{n}`").cast("int").alias(normalize_name(n)) for n in kept],
            *flags,
            F.col(LABEL),
        )

    def feature_names(self) -> list[str]:
        _, dropped = merge_service_columns(self.indicator_names)
        kept = [normalize_name(n) for n in self.indicator_names if n not in dropped]
        return ([c for c in BINARY_COLUMNS if c != LABEL] + NUMERIC_COLUMNS + kept
                + ["No_internet_service", "No_phone_service"])


def model_features() -> list[Column]:
    """The eight model features of a subscriber record, encoded as in training; TotalCharges must be a number already."""
    def has(column: str, level: str) -> Column:
        return F.coalesce(F.col(column) == level, F.lit(False))

    no_internet = has("InternetService", "No")
    for column, levels in DOCUMENTED_LEVELS.items():
        if "No internet service" in levels:
            no_internet = no_internet | has(column, "No internet service")
    return [
        F.col("tenure").cast("double").alias("tenure"),
        has("InternetService", "Fiber optic").alias("InternetService_Fiber_optic"),
        has("Contract", "Two year").alias("Contract_Two_year"),
        has("PaymentMethod", "Electronic check").alias("PaymentMethod_Electronic_check"),
        no_internet.cast("long").alias("No_internet_service"),
        F.col("TotalCharges").cast("double").alias("TotalCharges"),
        F.col("MonthlyCharges").cast("double").alias("MonthlyCharges"),
        binary_code(F.col("PaperlessBilling")).cast("long").alias("PaperlessBilling"),
    ]


def target_correlations(encoded: DataFrame, features: list[str], label: str = LABEL) -> list[tuple[str, float | None, int]]:
    """(feature, |Pearson r| with the label, rows used) for every feature, in one pass.

    Each pair is masked to rows where both sides are present; a constant side
    or fewer than two rows gives NULL (try_divide on a zero deviation).
    """
    aggs = []
    y = F.col(label).cast("double")
    for f in features:
        x = F.col(f"`{f}`").cast("double")
        both = x.isNotNull() & y.isNotNull() & ~F.isnan(x)
        xm, ym = F.when(both, x), F.when(both, y)
        aggs.append(F.abs(F.try_divide(F.covar_pop(xm, ym), F.stddev_pop(xm) * F.stddev_pop(ym))).alias(f"r_{f}"))
        aggs.append(F.count_if(both).alias(f"n_{f}"))
    row = encoded.agg(*aggs).first()
    return [(f, row[f"r_{f}"], int(row[f"n_{f}"])) for f in features]


def rank_correlations(corrs: list[tuple[str, float | None, int]]) -> list[tuple[str, float | None, int, int]]:
    """Rank 1 for the largest |r|; NULLs last; ties, also those that rounding hides, by feature name."""
    ordered = sorted(corrs, key=lambda t: (t[1] is None, -round(t[1] or 0.0, 12), t[0]))
    return [(f, r, n, i + 1) for i, (f, r, n) in enumerate(ordered)]


def select_features(ranked: list[tuple[str, float | None, int, int]],
                    threshold: float = CORRELATION_THRESHOLD) -> list[str]:
    """Features with |r| strictly above the threshold, in rank order; all of them if none passes."""
    chosen = [f for f, r, _, _ in ranked if r is not None and r > threshold]
    return chosen or [f for f, _, _, _ in ranked]


def _number(name: str) -> Column:
    """A feature as a number; NaN counts as missing."""
    value = F.col(f"`{name}`").cast("double")
    return F.when(~F.isnan(value), value)


@dataclass
class Scaler:
    """Mean and population deviation per feature, fitted on training rows."""

    means: dict[str, float]
    stds: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame, features: list[str]) -> "Scaler":
        aggs = []
        for f in features:
            v = _number(f)
            aggs += [F.avg(v).alias(f"m_{f}"), F.stddev_pop(v).alias(f"s_{f}")]
        row = train.agg(*aggs).first()
        means = {f: float(row[f"m_{f}"]) if row[f"m_{f}"] is not None else 0.0 for f in features}
        stds = {}
        for f in features:
            s = row[f"s_{f}"]
            stds[f] = 1.0 if s is None or s == 0.0 else float(s)
        return cls(means, stds)

    def columns(self, features: list[str]) -> list[Column]:
        return [((_number(f) - F.lit(self.means[f])) / F.lit(self.stds[f])).alias(f)
                for f in features]
