"""CSV members of zip archives."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType, TimestampNTZType, TimestampType

from augur.core.session import ship_library

ROWS_PER_BATCH = 10_000


def _parsed(text: Column, kind: DataType, date_format: str, timestamp_format: str) -> Column:
    if isinstance(kind, DateType):
        return F.to_date(text, date_format)
    if isinstance(kind, TimestampNTZType):
        return F.to_timestamp_ntz(text, F.lit(timestamp_format))
    if isinstance(kind, TimestampType):
        return F.to_timestamp(text, timestamp_format)
    return text.cast(kind)


def read_zipped_csv(spark: SparkSession, path: str, member: str, schema: StructType, date_format: str = "yyyy-MM-dd",
                    timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Rows of one named CSV member out of every ``*.zip`` file in a folder.

    Returns ``archive`` (the file's path), ``found`` and the columns of ``schema``. An archive without the
    member gives one row with ``found`` false and nulls. Members are UTF-8 with a header; columns are found by
    name, and those that a member lacks are null, as are empty fields. A value that can't be parsed is
    an error. Members are unpacked as a stream; an archive itself must fit a binary value (2 GB).
    """
    ship_library(spark)
    names = schema.fieldNames()

    def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as files:
                    if member not in files.namelist():
                        yield packed(archive.as_py(), False, [[None] * len(names)])
                        continue
                    with files.open(member) as data:
                        lines = csv.reader(io.TextIOWrapper(data, "utf-8-sig", newline=""))
                        header = {name: i for i, name in enumerate(next(lines, []))}
                        at = [header.get(name, -1) for name in names]
                        filled = (line for line in lines if line)
                        while part := list(islice(filled, ROWS_PER_BATCH)):
                            yield packed(archive.as_py(), True, [
                                [line[i] or None if 0 <= i < len(line) else None for i in at] for line in part])

    def packed(archive: str, found: bool, rows: list[list[str | None]]) -> pa.RecordBatch:
        columns = [pa.array(values, pa.string()) for values in zip(*rows)]
        return pa.RecordBatch.from_arrays(
            [pa.array([archive] * len(rows)), pa.array([found] * len(rows)), *columns],
            ["archive", "found", *[f"_{i}" for i in range(len(names))]])

    texts = "".join(f", _{i} string" for i in range(len(names)))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path", "content")
    return files.mapInArrow(to_rows, "archive string, found boolean" + texts).select("archive", "found", *[
        _parsed(F.col(f"_{i}"), field.dataType, date_format, timestamp_format).alias(field.name)
        for i, field in enumerate(schema)])
