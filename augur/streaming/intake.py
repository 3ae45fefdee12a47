"""Continuous versions of the hourly-ride and daily-demand intake jobs.

Each run processes every file that has arrived since the last run and
stops; schedule it as often as freshness requires, or replace the
available-now trigger with a processing-time trigger to keep it running.
The curated result always equals the batch intake over all rows received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.core.frames import distinct_rows
from augur.plans import demand, rides
from augur.streaming import upsert


def ride_hours_batch(out_dir: str):
    """foreachBatch handler: quarantine bad readings, upsert the rest by
    station and hour."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = distinct_rows(batch).withColumn("_reason", rides.quarantine_reason()).cache()
        bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
        upsert.append_batch(bad, f"{out_dir}/quarantine", batch_id)
        good = tagged.filter(F.col("_reason").isNull()).withColumn("ts", rides.hour_start())
        upsert.merge_latest(good, f"{out_dir}/curated", ["station_id", "ts"], ["loaded_at", "reading_id"],
                            F.to_date("ts"), rides.CURATED)
        tagged.unpersist()
    return handle


def stream_ride_hours(spark: SparkSession, landing: str, out_dir: str,
                      files_per_batch: int | None = None, table: str = "ride_hours") -> None:
    """Ingest the ride-hour files present in ``landing`` into ``out_dir``
    (``curated``, ``quarantine`` and the ``_progress`` checkpoint)."""
    stream = upsert.source_stream(spark, landing, table, files_per_batch)
    upsert.run_available(stream, ride_hours_batch(out_dir), f"{out_dir}/_progress")


def curated_ride_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    return upsert.read_latest(spark, f"{out_dir}/curated").select(*rides.CURATED)


def quarantined_ride_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined readings, each distinct row once however often it arrived."""
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch_id").distinct()


def ride_hours_stream_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``ride_hours`` from ``folder`` into a curated table kept under
    the checkpoint folder, and return that table."""
    out = upsert.output_folder(spark, "ride_hours_stream", folder)
    stream_ride_hours(spark, folder, out)
    return curated_ride_hours(spark, out)


def demand_batch(out_dir: str):
    """foreachBatch handler: upsert records by store, product and day."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_latest(distinct_rows(batch), f"{out_dir}/curated", demand.KEYS,
                            ["recorded_at", "record_id"], F.col("sale_date"), demand.CURATED)
    return handle


def stream_daily_demand(spark: SparkSession, landing: str, out_dir: str,
                        files_per_batch: int | None = None, table: str = "daily_demand") -> None:
    """Ingest the daily-demand files present in ``landing`` into ``out_dir``."""
    stream = upsert.source_stream(spark, landing, table, files_per_batch)
    upsert.run_available(stream, demand_batch(out_dir), f"{out_dir}/_progress")


def curated_daily_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    return upsert.read_latest(spark, f"{out_dir}/curated").select(*demand.CURATED)


def daily_demand_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``daily_demand`` from ``folder`` into a curated table kept
    under the checkpoint folder, and return that table."""
    out = upsert.output_folder(spark, "daily_demand_stream", folder)
    stream_daily_demand(spark, folder, out)
    return curated_daily_demand(spark, out)
