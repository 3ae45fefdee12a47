"""Hourly station ride jobs: intake, time and shuffle splits, naive
forecasts, gradient evaluation and the shared curated feature frame."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from augur.core.frames import distinct_rows
from augur.core.session import new_version
from augur.operators import drift, metrics, split
from augur.operators.encode import latest_per_key
from augur.sources.archives import read_zipped_csv
from augur.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

FEATURES = ["temp", "atemp", "hum", "windspeed", "hr", "weekday", "season", "holiday", "workingday"]
TARGET = "cnt"
CURATED = ["station_id", "ts", "reading_id", "season", "holiday", "workingday", "weekday", "temp",
           "atemp", "hum", "windspeed", "cnt", "loaded_at"]
REFERENCE_END = "2023-01-28 23:00:00"


def quarantine_reason():
    """First failing check of a raw reading, or null when it passes."""
    hr, cnt = F.col("hr"), F.col("cnt")
    return (F.when(hr.isNull() | (hr < 0) | (hr > 23), F.lit("bad_hour"))
            .when(cnt.isNull() | (cnt < 0), F.lit("bad_count")))


def hour_start():
    """The reading's hour as a timestamp without time zone."""
    d = F.col("dteday")
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.col("hr"), F.lit(0), F.lit(0))


def curate_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated, quarantine): exact copies counted once, bad readings set
    aside with a reason, and per (station, hour) the latest arrival kept
    (ties to the larger reading_id)."""
    df = raw.withColumn("_reason", quarantine_reason())
    quarantine = distinct_rows(df.filter(F.col("_reason").isNotNull())).withColumnRenamed("_reason", "reason")
    good = df.filter(F.col("_reason").isNull()).drop("_reason").withColumn("ts", hour_start())
    latest = latest_per_key(good.drop("dteday", "hr"), ["station_id", "ts"], ["loaded_at", "reading_id"])
    return latest.select(*CURATED), quarantine


def curated_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Curated hourly table: one reading per station and hour."""
    return curate_readings(read_table(spark, folder, "ride_hours"))[0]


def write_ride_hours_intake(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write ``curated`` and ``quarantine`` tables under ``out_dir``."""
    curated, quarantine = curate_readings(read_table(spark, folder, "ride_hours"))
    write_table(curated, f"{out_dir}/curated")
    write_table(quarantine, f"{out_dir}/quarantine")


def ride_hours_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated and the quarantined readings to a new folder; return the curated ones."""
    out = new_version(spark, "ride_hours")
    write_ride_hours_intake(spark, folder, out)
    return spark.read.parquet(f"{out}/curated")


#: Columns of exported readings.
READING = ("reading_id long, station_id long, dteday date, hr int, season int, holiday int, workingday int, weekday int, "
           "temp double, atemp double, hum double, windspeed double, cnt int, loaded_at timestamp_ntz")


def archived_readings(spark: SparkSession, path: str, member: str = "hour.csv") -> DataFrame:
    """Readings of all zipped exports in a folder.

    They are unpacked once, to a new table. Exports without the member are named in the log.
    """
    out = new_version(spark, "ride_archives")
    write_table(read_zipped_csv(spark, path, member, StructType.fromDDL(READING)), out, partition_by=["found"])
    read = spark.read.schema(f"archive string, {READING}, found boolean").parquet(out)
    for row in read.where("not found").select("archive").toLocalIterator():
        log.warning("no %s in %s", member, row.archive)
    return read.where("found").drop("archive", "found")


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows with the hour of day restored from ``ts`` and every model
    feature present."""
    return curated_hours(spark, folder).withColumn("hr", F.hour("ts")).dropna(subset=FEATURES)


def ride_time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the first 80% of hours (in time order) train, the rest test."""
    cur = curated_hours(spark, folder).select("station_id", "ts", "cnt")
    return split.time_split(cur, ["station_id"], "ts", 0.8).select("station_id", "ts", "cnt", "split")


def ride_shuffle_splits(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Fifty independent 80/20 splits of the curated hourly rows."""
    cur = curated_hours(spark, folder).select("station_id", "ts")
    return split.shuffle_splits(cur, ["station_id", "ts"], n_splits=50, test_size=0.2, seed=seed)


def ride_naive_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Same-hour-last-week forecast errors per station and overall.

    The forecast is an equi-join on (station, ts - 168 h), so it shuffles by
    station and hour rather than sorting whole station series.
    """
    cur = curated_hours(spark, folder).select("station_id", "ts", "cnt")
    prev = cur.select("station_id", (F.col("ts") + F.expr("INTERVAL 168 HOURS")).alias("ts"),
                      F.col("cnt").alias("forecast"))
    pairs = cur.join(prev, ["station_id", "ts"]).withColumn("cnt", F.col("cnt").cast("double"))
    both = pairs.withColumn("station_id", F.col("station_id")).unionByName(
        pairs.withColumn("station_id", F.lit(None).cast("bigint")))
    m = metrics.regression_metrics(both, "cnt", "forecast", by=["station_id"])
    return m.select("station_id", "rows", "mae", "mse", "rmse", "r2", "mape", "accuracy")


def ride_intercept_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Squared-error gradient and SSE in the intercept of ``atemp ≈ b + 0.64 temp``
    at candidate intercepts; one aggregate of five sufficient sums."""
    rows = curated_hours(spark, folder).dropna(subset=["temp", "atemp"])
    slope = 0.64
    resid0 = F.col("atemp") - F.lit(slope) * F.col("temp")
    s = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(resid0).alias("s1"), F.sum(resid0 * resid0).alias("s2"))
    cands = s.withColumn("intercept", F.explode(F.array(*[F.lit(b) for b in (-0.5, 0.0, 0.5, 0.95, 1.0)])))
    b = F.col("intercept")
    return cands.select(b, (-2 * (F.col("s1") - F.col("n") * b)).alias("gradient"),
                        (F.col("s2") - 2 * b * F.col("s1") + F.col("n") * b * b).alias("sse"))


DRIFT_NUMERIC = ["temp", "atemp", "hum", "windspeed", "hr", "weekday", "cnt"]
DRIFT_CATEGORICAL = ["season", "holiday", "workingday"]


def with_period(df: DataFrame) -> DataFrame:
    """Add ``period``: 'reference' up to the end of the first four weeks,
    'current' after."""
    end = F.lit(REFERENCE_END).cast("timestamp_ntz")
    return df.withColumn("period", F.when(F.col("ts") <= end, "reference").otherwise("current"))


def ride_reference_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of ride features and counts after the first four weeks."""
    cur = with_period(curated_hours(spark, folder))
    hr_cols = cur.withColumn("hr", F.hour("ts"))
    return drift.drift_report(hr_cols, "period", DRIFT_NUMERIC, DRIFT_CATEGORICAL)
