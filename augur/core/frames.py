"""Frame helpers: exact-row de-duplication, identifier quoting, unpivoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Back-quote a column name so spaces, '?', '%' or '/' survive SQL parsing."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str):
    """Column reference that tolerates any characters in the name."""
    return F.col(quote(name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Count exact repeated rows once.

    A hash aggregate over all columns, combined map-side, so a key repeated
    many times is collapsed before the shuffle.
    """
    return df.distinct()


def ratio_columns(df: DataFrame, after: str = "bankrupt") -> list[str]:
    """Feature columns stored after the label column, in stored order."""
    names = df.columns
    return names[names.index(after) + 1:]


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str],
            name_col: str = "feature", value_col: str = "value",
            cast: str = "double") -> DataFrame:
    """Long form ``(ids..., feature, value)`` of wide feature columns.

    A narrow operation: each input row becomes ``len(values)`` rows inside the
    same task, so it fuses with the scan and the aggregate that follows.
    """
    stacked = F.explode(F.array(*[
        F.struct(F.lit(v).alias(name_col), col(v).cast(cast).alias(value_col)) for v in values
    ])).alias("_kv")
    return df.select(*[col(i) for i in ids], stacked).select(*ids, f"_kv.{name_col}", f"_kv.{value_col}")


def finite(c) -> "F.Column":
    """True when a double is neither null, NaN nor infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
