"""Feature encoders: standardisation, one-hot arrays and sorted label codes.

Fitted state is always small (one mean and std per column, one vocabulary
per categorical column) and is joined back to the rows as a one-row table, so
encoding is a single narrow pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from augur.core.frames import col

_K = "_fit_key"


def _attach(df: DataFrame, state: DataFrame) -> DataFrame:
    """Join a one-row fitted state onto every row (broadcast; one row)."""
    return df.withColumn(_K, F.lit(0)).join(F.broadcast(state.withColumn(_K, F.lit(0))), _K).drop(_K)


def scaling_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``<c>__mean`` and ``<c>__std`` (population; 0 replaced by 1)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(col(c)).alias(f"{c}__mean"), F.stddev_pop(col(c)).alias(f"{c}__sd")]
    row = df.agg(*aggs)
    out = []
    for c in cols:
        out += [F.col(f"{c}__mean"),
                F.when(F.col(f"{c}__sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__sd")).alias(f"{c}__std")]
    return row.select(*out)


def standardize(df: DataFrame, cols: Sequence[str], stats: DataFrame | None = None,
                prefix: str = "z_") -> DataFrame:
    """Add ``<prefix><c> = (c - mean) / std``; nulls stay null. ``stats``
    from ``scaling_stats`` (fitted on training rows) or fitted on ``df``."""
    stats = scaling_stats(df, cols) if stats is None else stats
    joined = _attach(df, stats)
    z = [((col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__std")).alias(f"{prefix}{c}") for c in cols]
    keep = [col(c) for c in df.columns]
    return joined.select(*keep, *z)


def categories(df: DataFrame, column: str, null_category: bool = True) -> DataFrame:
    """One row with ``<column>__cats``: distinct non-null values in code-point
    order, then a null entry when the column has nulls (and asked for).

    Distinct values are found by a distributed group-by; only the vocabulary
    is gathered.
    """
    distinct = df.groupBy(col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    cats = distinct.agg(F.array_sort(F.collect_list(F.when(F.col("_v").isNotNull(), F.col("_v")))).alias("_s"),
                        F.max(F.col("_v").isNull().cast("int")).alias("_hasnull"))
    tail = F.when((F.col("_hasnull") == 1) & F.lit(null_category),
                  F.array(F.lit(None).cast("string"))).otherwise(F.array().cast("array<string>"))
    return cats.select(F.concat(F.col("_s").cast("array<string>"), tail).alias(f"{column}__cats"))


def one_hot_arrays(df: DataFrame, cols: Sequence[str], fitted: DataFrame | None = None,
                   null_category: bool = True) -> DataFrame:
    """Add ``<c>_codes`` (0/1 per category) and ``<c>_categories``.

    A value not in the vocabulary (unseen at fitting) gives all zeros.
    """
    if fitted is None:
        fitted = None
        for c in cols:
            cat = categories(df, c, null_category)
            fitted = cat if fitted is None else _attach(fitted, cat)
    joined = _attach(df, fitted)
    extra = []
    for c in cols:
        cats = F.col(f"{c}__cats")
        value = col(c).cast("string")
        extra.append(F.transform(cats, lambda x: F.when(x.eqNullSafe(value), 1).otherwise(0)).alias(f"{c}_codes"))
        extra.append(cats.alias(f"{c}_categories"))
    return joined.select(*[col(c) for c in df.columns], *extra)


def indicator_columns(df: DataFrame, cols: Sequence[str], drop_first: bool = True,
                      fitted: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Wide 0/1 columns ``<c>=<value>`` over sorted non-null values (the first
    dropped when asked); null gives all zeros. Returns the frame and the new
    column names (known only after fitting the vocabularies)."""
    if fitted is None:
        fitted = None
        for c in cols:
            cat = categories(df, c, null_category=False)
            fitted = cat if fitted is None else _attach(fitted, cat)
    row = fitted.first()
    names, exprs = [], []
    for c in cols:
        values = [v for v in row[f"{c}__cats"] if v is not None]
        if drop_first:
            values = values[1:]
        for v in values:
            name = f"{c}={v}"
            names.append(name)
            exprs.append(F.when(col(c).cast("string") == F.lit(v), 1.0).otherwise(0.0).alias(name))
    return df.select(*[col(c) for c in df.columns], *exprs), names


def label_codes(df: DataFrame, column: str) -> DataFrame:
    """``(value, code)``: distinct non-null values coded 0..k-1 in code-point
    order. A table of vocabulary size, joined back by the caller."""
    distinct = df.select(col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy(F.lit(0)).orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    A max over a struct led by the order columns: a hash aggregate with
    map-side combining, so a key repeated a million times costs no more than
    a key seen once.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*[col(c) for c in order + rest])).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
