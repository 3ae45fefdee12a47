"""Column expressions over arrays of words."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tables of up to this many rows, of a few numbers each, are sent to all executors.
BROADCAST_ROWS = 500_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also if a lambda inside uses it often."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Text with A-Z in lower case and all other letters as they are."""
    plain = F.char_length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words(text: Column, separators: str) -> Column:
    """Words between separators (a regular expression); null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")


def runs(items: Column, size: int, body: Callable[[Column], Column]) -> Column:
    """``body`` of every run of ``size`` neighbours in an array; empty if it is shorter."""
    last = F.size(items) - size + 1
    positions = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.transform(positions, lambda i: body(F.slice(items, i, size)))


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """The table with a broadcast hint if it was counted to be small; else Spark shuffles it."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
