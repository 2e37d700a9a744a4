"""Loading rows under key and length rules, and repairing tables that hold copies of their rows.

Parquet tables enforce neither keys nor lengths, so the rules are settled while loading: every row
gets a status, rows that break a rule are set aside, and only the others reach the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Status of a row that takes its place in the table; the others name the rule that it breaks.
LOADED = "loaded"


def breach(key: Column, strings: list[Column], max_chars: int) -> Column:
    """The first rule that a row breaks by itself: 'negative_id', 'too_long' or null."""
    too_long = F.lit(False)
    for s in strings:
        too_long = too_long | F.coalesce(F.char_length(s) > max_chars, F.lit(False))
    return F.when(key < 0, "negative_id").when(too_long, "too_long")


def admit(rows: DataFrame, key: str, order: list[str], strings: list[str], max_chars: int) -> DataFrame:
    """``rows`` with ``status``: the first row with a key, in ``order``, is loaded, later ones are
    'duplicate_key'. Rows that break a rule by themselves take no key; rows without a key get one
    later (see ``fill_keys``) and are loaded. ``order`` has to be unique.

    The first row of each key comes from an aggregate that is combined before the shuffle, so a
    key that very many rows claim costs no more than others.
    """
    judged = rows.withColumn("__breach", breach(F.col(key), [F.col(s) for s in strings], max_chars))
    place = F.struct(*order)
    claims = judged.filter(F.col("__breach").isNull() & F.col(key).isNotNull())
    firsts = claims.groupBy(F.col(key).alias("__key")).agg(F.min(place).alias("__first"), F.count("*").alias("__claims")).filter("__claims > 1")
    # Keys claimed once need no check; rows without a key never meet one, as null equals nothing.
    status = F.coalesce("__breach", F.when(F.col("__first") != place, "duplicate_key"), F.lit(LOADED))
    return judged.join(firsts, F.col(key) == F.col("__key"), "left").withColumn("status", status).drop("__breach", "__key", "__first", "__claims")


def fill_keys(rows: DataFrame, key: str, position: str, above: int) -> DataFrame:
    """Rows that are loaded without a key get one above ``above``, rising with ``position``, a unique
    whole number; rows that aren't loaded lose theirs. Keys may have gaps: none has to be counted."""
    first = rows.filter((F.col("status") == LOADED) & F.col(key).isNull()).agg(F.min(position)).first()[0] or 0
    new = F.lit(above) + F.col(position) - F.lit(first) + 1
    return rows.withColumn(key, F.when(F.col("status") == LOADED, F.coalesce(F.col(key), new)))


def same_content(columns: list[str]) -> Column:
    """A fixed-size name of a row's content: null differs from empty text, and no two contents share
    one, whatever characters they hold. (SHA-256 of the values with their lengths.)"""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def copy_groups(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per distinct content of ``columns``: ``content``, the smallest ``key`` as ``keep`` and the number of
    rows as ``copies``. Combined before the shuffle, so a content that fills a third of the table is
    one row per task."""
    return rows.groupBy(same_content(columns).alias("content")).agg(F.min(key).alias("keep"), F.count("*").alias("copies"))
