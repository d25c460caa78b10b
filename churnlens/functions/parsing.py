"""Column expressions that read dirty text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (tabs and newlines included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_decimal(c: Column) -> Column:
    """Trimmed text read as a plain decimal number, else NULL.

    'NaN', 'n/a', '-', blanks and thousands separators give NULL.
    """
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """NULL for NaN; Spark treats NaN as a value larger than any number."""
    return F.when(~F.isnan(c), c)


def usable_number(c: Column) -> Column:
    """Double value, NULL for NULL and NaN."""
    return nan_to_null(c.cast("double"))


# Spellings of a true outcome and a false outcome in feedback labels (compared
# after trimming and lower-casing).
POSITIVE_LABELS = ["yes", "1", "true"]
NEGATIVE_LABELS = ["no", "0", "false"]


def feedback_label(c: Column) -> Column:
    """Lenient 0/1 reading of a feedback label; NULL when it is not recognised."""
    t = F.lower(strip_ws(c))
    return F.when(t.isin(POSITIVE_LABELS), F.lit(1)).when(t.isin(NEGATIVE_LABELS), F.lit(0))


def yes_no_label(c: Column) -> Column:
    """Strict reading of a subscriber label: exactly 'Yes' is 1, exactly 'No' is 0."""
    return F.when(c == "Yes", F.lit(1)).when(c == "No", F.lit(0))
