"""Date helpers for timestamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerlens.config import AS_OF

_MICROS_PER_DAY = 86_400_000_000


def as_of_literal(as_of: str = AS_OF) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.to_timestamp_ntz(F.lit(as_of), F.lit("yyyy-MM-dd HH:mm:ss"))


def whole_days_between(start: str | Column, end: Column) -> Column:
    """floor((end - start) / 24 h) as bigint; negative when start is after end.

    datediff and timestampdiff(DAY) both count calendar boundaries, which
    differs from elapsed whole days when the time of day is not midnight.
    """
    start_c = F.col(start) if isinstance(start, str) else start
    micros = F.timestamp_diff("MICROSECOND", start_c, end)
    # Floor division on integers: exact for negative differences too.
    q = micros.cast("long") / F.lit(_MICROS_PER_DAY)
    return F.floor(q).cast("long")


def month_of(c: str | Column) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")
