"""String comparison rules of the source tables.

The relational source compares text with a case-insensitive collation that also ignores
trailing spaces. Spark 4 expresses the same rule as the collation ``UTF8_LCASE_RTRIM``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCE_COLLATION = "UTF8_LCASE_RTRIM"


def equals_as_source(col: Column, value: str) -> Column:
    """``col = value`` under the source's collation: case and trailing spaces ignored."""
    return F.collate(col, SOURCE_COLLATION) == F.lit(value)


def like_as_source(col: Column, pattern: str) -> Column:
    """SQL LIKE with letters compared without regard to case."""
    return col.ilike(pattern)


def comparable(col: Column) -> Column:
    """The text in the form that the source's collation compares, for grouping and joining; null if
    nothing is left of it."""
    return F.nullif(F.lower(F.rtrim(col)), F.lit(""))
