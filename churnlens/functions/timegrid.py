"""Time arithmetic that does not depend on the session time zone.

Days are UTC days and evaluation times are multiples of a step since the Unix
epoch, computed from epoch microseconds so results are the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def step_ceil(ts: Column | str, step_seconds: int) -> Column:
    """Index of the first evaluation time ``t = k * step`` with ``t >= ts``."""
    step = step_seconds * MICROS_PER_SECOND
    return F.ceil(F.unix_micros(_col(ts)) / F.lit(step)).cast("long")


def step_floor(ts: Column | str, step_seconds: int) -> Column:
    """Index of the last evaluation time ``t = k * step`` with ``t <= ts``."""
    step = step_seconds * MICROS_PER_SECOND
    return F.floor(F.unix_micros(_col(ts)) / F.lit(step)).cast("long")


def step_time(step_index: Column | str, step_seconds: int) -> Column:
    """Timestamp of evaluation step ``k``."""
    return F.timestamp_micros(_col(step_index) * F.lit(step_seconds * MICROS_PER_SECOND))


def minute_floor(ts: Column | str) -> Column:
    return step_time(step_floor(ts, 60), 60)
