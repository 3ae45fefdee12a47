"""Tables that jobs write between their steps, and connected components."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.core.session import ship_library, work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder in the shared checkpoint folder and read it back.

    What follows starts from the files, so a lost executor never repeats the steps before.
    """
    path = os.path.join(work_dir(df.sparkSession, name), uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Tables that a job needs for a while only. ``clear`` deletes those written so far.

    Call it when all that reads them is itself written; a retry after a lost executor would miss them.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, []

    def stored(self, df: DataFrame) -> DataFrame:
        """Write a table to a new folder in the shared checkpoint folder and read it back."""
        path = os.path.join(work_dir(self.spark, "steps"), uuid.uuid4().hex)
        self.folders.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Delete the folders that this object made."""
        while self.folders:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folders.pop())
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable by the workers."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, under the given names, whatever else the table has."""
    return df.select(*[df[source].alias(name) for name, source in columns.items()])


def components(edges: DataFrame, spark: SparkSession) -> DataFrame:
    """Connected components of edges (a, b): a row (node, root) for each node, root the smallest.

    Alternates two rewirings that keep components as they are: each node links its
    larger neighbours to its smallest one, then its smaller neighbours likewise. Both
    are joins on narrow rows; the edges end as stars around the roots after a number
    of rounds that follows the logarithm of the longest path.
    """
    def smallest(e: DataFrame) -> DataFrame:
        return e.groupBy("u").agg(F.min("v").alias("m"))

    edges = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = smallest(both).withColumn("m", F.least("u", "m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = smallest(large)
        small = large.join(low, "u").select(
            F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                              F.struct(F.col("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        edges = stored(small.where("u <> v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v"), F.col("v")).distinct())
