"""Reproducible splitting: stratified holdouts, three-way splits, folds,
repeated shuffle splits, mini-batches and time-ordered splits.

Membership depends only on the seed and the row key (``augur.core.hashing``),
never on partitioning. Exact per-class sizes need a rank of each row within
its class in hash order; that rank is a running count over hash buckets
sized so that no bucket exceeds ``rows_per_bucket`` rows, so even a class
holding most of the table is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from augur.core.hashing import uniform
from augur.core.ordered import running_totals

NULL_CLASS = "\u0000null"


def _class_key(label: str | None):
    if label is None:
        return F.lit("all")
    return F.coalesce(F.col(label).cast("string"), F.lit(NULL_CLASS))


def hash_rank(df: DataFrame, keys: Sequence[str], groups: Sequence[str], seed, salt: Sequence = (),
              rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``_rank``: 0-based position of each row within its group when the
    group is ordered by ``uniform(seed, salt..., keys...)`` then by key."""
    keys, groups = list(keys), list(groups)
    d = df.withColumn("_u", uniform(seed, *salt, *keys)).withColumn("_one", F.lit(1))
    sizes = d.groupBy(*groups).agg(F.count(F.lit(1)).alias("_gn"))
    d = d.join(sizes, groups).withColumn(
        "_b", F.floor(F.col("_u") * F.ceil(F.col("_gn") / F.lit(rows_per_bucket))).cast("int"))
    ranked = running_totals(d.drop("_gn"), groups, ["_u", *keys], ["_one"], bucket_col="_b")
    return ranked.withColumn("_rank", F.col("cum__one") - 1).drop("_u", "_one", "_b", "cum__one")


def largest_remainder(sizes: DataFrame, total, order_col: str = "_order") -> DataFrame:
    """Per-class quota ``floor(n_c × T / n)`` plus one for the classes with the
    largest remainders until ``T`` is reached (ties by ``order_col``).

    ``sizes`` has one row per class with ``_cls``, ``_n`` and ``order_col``;
    ``total`` is a Column (may reference ``_all``, the overall row count).
    The table has one row per class, so its windows are tiny.
    """
    allw = Window.partitionBy(F.lit(0))
    s = sizes.withColumn("_all", F.sum("_n").over(allw)).withColumn("_T", total.cast("long"))
    share = "cast(_n as decimal(19,0)) * cast(_T as decimal(19,0))"  # two large counts overflow a long
    s = s.withColumn("_base", F.expr(f"{share} div _all").cast("long"))
    s = s.withColumn("_rem", F.expr(f"{share} % _all"))
    s = s.withColumn("_deficit", F.col("_T") - F.sum("_base").over(allw))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("_rem").desc(), F.col(order_col).asc_nulls_last())
    s = s.withColumn("_pos", F.row_number().over(order))
    return s.withColumn("_quota", F.col("_base") + (F.col("_pos") <= F.col("_deficit")).cast("long")).select(
        "_cls", "_quota")


def _ceil_share(share: float, n):
    return F.ceil(F.lit(float(share)) * n)


def stratified_holdout(df: DataFrame, key: str, label: str | None, test_size: float = 0.2,
                       seed=42) -> DataFrame:
    """Add ``split`` ('train' / 'test') with exactly ``ceil(test_size × n)``
    test rows, allotted to classes by largest remainder."""
    d = df.withColumn("_cls", _class_key(label))
    sizes = d.groupBy("_cls").agg(F.count(F.lit(1)).alias("_n"),
                                  (F.first(F.col(label)) if label else F.lit(0)).alias("_order"))
    quotas = largest_remainder(sizes, _ceil_share(test_size, F.col("_all")))
    ranked = hash_rank(d, [key], ["_cls"], seed).join(quotas, "_cls")
    return ranked.withColumn("split", F.when(F.col("_rank") < F.col("_quota"), "test").otherwise("train")) \
        .drop("_cls", "_rank", "_quota")


def stratified_three_way(df: DataFrame, key: str, label: str, test_size: float = 0.2,
                         val_size: float = 0.25, seed=42) -> DataFrame:
    """Add ``split`` ('train', 'validation', 'test'): first ``ceil(test_size × n)``
    test rows, then ``ceil(val_size × rest)`` validation rows, both cuts
    stratified by largest remainder, on one hash order."""
    d = df.withColumn("_cls", _class_key(label))
    sizes = d.groupBy("_cls").agg(F.count(F.lit(1)).alias("_n"), F.first(F.col(label)).alias("_order"))
    q_test = largest_remainder(sizes, _ceil_share(test_size, F.col("_all"))).withColumnRenamed(
        "_quota", "_qt")
    rest = sizes.join(q_test, "_cls").withColumn("_n", F.col("_n") - F.col("_qt"))
    q_val = largest_remainder(rest.select("_cls", "_n", "_order"), _ceil_share(val_size, F.col("_all"))) \
        .withColumnRenamed("_quota", "_qv")
    ranked = hash_rank(d, [key], ["_cls"], seed).join(q_test, "_cls").join(q_val, "_cls")
    split = (F.when(F.col("_rank") < F.col("_qt"), "test")
             .when(F.col("_rank") < F.col("_qt") + F.col("_qv"), "validation").otherwise("train"))
    return ranked.withColumn("split", split).drop("_cls", "_rank", "_qt", "_qv")


def stratified_folds(df: DataFrame, key: str, label: str | None, k: int = 5, seed=42) -> DataFrame:
    """Add ``fold`` 0..k-1: within each class fold sizes differ by at most
    one, lower folds taking the extra rows."""
    d = df.withColumn("_cls", _class_key(label))
    return hash_rank(d, [key], ["_cls"], seed).withColumn(
        "fold", (F.col("_rank") % k).cast("int")).drop("_cls", "_rank")


def fold_counts(folded: DataFrame, label: str, k: int) -> DataFrame:
    """Rows of each class in and out of each fold: ``(fold, label, test_rows,
    train_rows)``."""
    per = folded.groupBy("fold", F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("test_rows"))
    tot = folded.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("_all"))
    grid = tot.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    out = grid.join(per, ["fold", "label"], "left").withColumn("test_rows", F.coalesce("test_rows", F.lit(0)))
    return out.select("fold", "label", F.col("test_rows").cast("bigint"),
                      (F.col("_all") - F.col("test_rows")).cast("bigint").alias("train_rows"))


def shuffle_splits(df: DataFrame, keys: Sequence[str], n_splits: int = 50, test_size: float = 0.2,
                   seed=42) -> DataFrame:
    """``n_splits`` independent splits: rows ``(split_no, keys..., part)``,
    each split with exactly ``ceil(test_size × n)`` test rows."""
    keys = list(keys)
    d = df.select(*keys).withColumn("split_no", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
    ranked = hash_rank(d, keys, ["split_no"], seed, salt=[F.col("split_no")])
    sizes = d.groupBy("split_no").agg(F.count(F.lit(1)).alias("_n"))
    out = ranked.join(sizes, "split_no").withColumn(
        "part", F.when(F.col("_rank") < _ceil_share(test_size, F.col("_n")), "test").otherwise("train"))
    return out.select(F.col("split_no").cast("int"), *keys, "part")


def minibatches(df: DataFrame, key: str, size: int = 32, epochs: int = 3, seed=42) -> DataFrame:
    """``(epoch, key, batch)``: per epoch a hash order of the rows cut into
    batches of ``size`` (the last may be short)."""
    d = df.select(key).withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    ranked = hash_rank(d, [key], ["epoch"], seed, salt=[F.col("epoch")])
    return ranked.select(F.col("epoch").cast("int"), key,
                         F.floor(F.col("_rank") / size).cast("int").alias("batch"))


def time_split(df: DataFrame, series: Sequence[str], order: str, fraction: float = 0.8) -> DataFrame:
    """Add ``split``: per series the first ``floor(n × fraction)`` rows in
    time order are 'train', the rest 'test'."""
    series = list(series)
    d = df.withColumn("_t", F.unix_micros(F.col(order).cast("timestamp"))).withColumn("_one", F.lit(1))
    ranked = running_totals(d, series, ["_t"], ["_one"])
    sizes = d.groupBy(*series).agg(F.count(F.lit(1)).alias("_n"))
    out = ranked.join(sizes, series)
    cut = F.floor(F.col("_n") * F.lit(float(fraction)))
    return out.withColumn("split", F.when(F.col("cum__one") <= cut, "train").otherwise("test")).drop(
        "_t", "_one", "cum__one", "_n")
