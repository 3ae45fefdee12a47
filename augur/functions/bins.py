"""Right-closed fixed bins (``x <= edge``), which Spark's Bucketizer
(left-closed) does not give."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_bins(value, edges: Sequence[float]) -> Column:
    """Bin index: 0 for ``x <= edges[0]``, i for ``edges[i-1] < x <= edges[i]``,
    ``len(edges)`` above the last edge; null stays null."""
    x = F.col(value) if isinstance(value, str) else value
    expr = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        expr = F.when(x <= F.lit(edges[i]), F.lit(i)).otherwise(expr)
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(expr.cast("int"))


def bin_names(index: Column, names: Sequence[str]) -> Column:
    """Name of a bin index from a literal array; null index gives null."""
    return F.when(index.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), index + 1))


def interval_names(prefix: str, edges: Sequence[float]) -> list[str]:
    """Names such as ``income_k_(-inf,55)`` ... ``income_k_(95,inf)``."""
    bounds = ["-inf"] + [_fmt(e) for e in edges] + ["inf"]
    return [f"{prefix}_({bounds[i]},{bounds[i + 1]})" for i in range(len(edges) + 1)]


def _fmt(e: float) -> str:
    return str(int(e)) if float(e).is_integer() else str(e)
