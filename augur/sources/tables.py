"""Parquet and CSV tables addressed by a folder and a table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from augur.core.session import ship_library


def table_path(folder: str, name: str) -> str:
    """``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections applied later are
    pushed into the scan by the optimizer."""
    ship_library(spark)
    return spark.read.parquet(table_path(folder, name))


def read_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",",
             schema=None, date_format: str = "yyyy-MM-dd",
             timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read delimited text with or without a header.

    Give a schema for anything large: inference costs a full extra pass.
    """
    reader = (spark.read.option("header", str(header).lower()).option("sep", sep)
              .option("dateFormat", date_format).option("timestampFormat", timestamp_format))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "error",
                partition_by: list[str] | None = None) -> None:
    """Write results as Parquet, CSV (with header) or JSON lines."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
