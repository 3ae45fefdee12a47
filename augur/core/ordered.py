"""Running sums and order statistics without one-task-per-group windows.

A window ordered within a whole group puts the group into one task; with a
hot group holding a third of the table that task is the job. Instead, rows
are split into value-range buckets per group (bucket edges from an
approximate-quantile sketch, or any monotone bucket column the caller
supplies), totals per bucket become offsets in a table of at most
``groups x buckets`` rows, and the row-level window runs per (group, bucket).

The result is exact: bucketing only decides which rows are summed together,
never which rows are counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ONE = "_one"


def running_totals(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str] | str,
                   sum_cols: Sequence[str], *, descending: bool = False, buckets: int = 64,
                   bucket_col: str | None = None, with_next: bool = False,
                   accuracy: int = 10000) -> DataFrame:
    """Add ``cum_<c>``: inclusive running sum of ``c`` per group in order.

    ``order_cols`` must order the rows of a group totally (append a key as a
    tie-breaker when needed). The first order column drives the buckets.
    With ``with_next`` a column ``next_value`` holds the following value of the
    first order column within the group (null on the last row).
    ``bucket_col`` names a precomputed bucket index that is non-decreasing in
    the order, for example ``floor(u * n)`` of a uniform hash.
    """
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    groups = list(group_cols) or [_ONE]
    base = df if group_cols else df.withColumn(_ONE, F.lit(0))
    lead = order_cols[0]
    key = F.col(lead)
    if descending:
        base = base.withColumn("_ord", -F.col(lead))
        key = F.col("_ord")

    if bucket_col is None:
        qs = [i / buckets for i in range(1, buckets)]
        splits = base.groupBy(*groups).agg(
            F.percentile_approx(key, qs, accuracy).alias("_splits"))
        base = base.join(splits, groups, "left").withColumn(
            "_bucket",
            F.coalesce(F.size(F.filter(F.col("_splits"), lambda s: s < key)), F.lit(0)),
        ).drop("_splits")
    else:
        base = base.withColumn("_bucket", F.col(bucket_col))

    totals = base.groupBy(*groups, "_bucket").agg(
        *[F.sum(c).alias(f"_bt_{c}") for c in sum_cols],
        F.min(key).alias("_bmin"),
    )
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    by_bucket = Window.partitionBy(*groups).orderBy("_bucket")
    offsets = totals.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        F.lead("_bmin").over(by_bucket).alias("_next_bmin"),
    )

    ordering = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*ordering)
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    out = base.join(offsets, groups + ["_bucket"])
    cols = [F.col(c) for c in df.columns]
    cols += [(F.col(f"_off_{c}") + F.sum(c).over(running)).alias(f"cum_{c}") for c in sum_cols]
    if with_next:
        nxt = F.lead(key).over(inside)
        nxt = F.coalesce(nxt, F.col("_next_bmin"))
        cols.append((-nxt if descending else nxt).alias("next_value"))
    return out.select(*cols)


def values_at_ranks(counted: DataFrame, group_cols: Sequence[str], value_col: str,
                    count_col: str, cum_col: str, targets: DataFrame) -> DataFrame:
    """Values at 0-based ranks.

    ``counted`` holds distinct values per group with their multiplicity and
    inclusive running count; ``targets`` holds ``(group..., tag, rank)``.
    Returns ``(group..., tag, value)``. The range match runs as a hash join on
    the group keys, so each row only meets the targets of its own group.
    """
    g = list(group_cols)
    c = counted.alias("c")
    t = targets.alias("t")
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"t.{k}")) for k in g]
    cond.append(F.col("t.rank") >= F.col(f"c.{cum_col}") - F.col(f"c.{count_col}"))
    cond.append(F.col("t.rank") < F.col(f"c.{cum_col}"))
    joined = c.join(t, cond)
    return joined.select(*[F.col(f"t.{k}").alias(k) for k in g], F.col("t.tag"),
                         F.col(f"c.{value_col}").alias("value"))
