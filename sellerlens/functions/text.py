"""Text helpers that keep the work inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space (tabs, no-break spaces, ideographic space, ...) plus the
# four ASCII separators that Python's str.strip also removes.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (F.trim only removes spaces)."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def null_to_empty(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def blank(c: str | Column) -> Column:
    """True when the text is null or only white space."""
    return strip(null_to_empty(c)) == ""


def empty_text(c: str | Column) -> Column:
    """True when the text is null or exactly ''; ' ' is not empty."""
    return null_to_empty(c) == ""


def quoted(name: str) -> str:
    """A column name as Spark SQL reads it, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def texts_to_empty(df: DataFrame) -> DataFrame:
    """Replace null in every string column with '' and leave other columns alone."""
    cols = [
        F.coalesce(F.col(quoted(f.name)), F.lit("")).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(quoted(f.name))
        for f in df.schema.fields
    ]
    return df.select(*cols)
