"""Census cohort drift: do people in three middle education levels differ
in distribution from everyone else?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.core.frames import distinct_rows
from augur.operators import drift
from augur.sources.tables import read_table

# The cohort compared against all other people, by exact education value.
MIDDLE_EDUCATION = ["some-college", "upper-secondary", "bachelor"]
NUMERIC = ["education_num", "age", "capital_gain", "hours_per_week", "capital_loss", "fnlwgt"]
CATEGORICAL = ["education", "occupation", "native_country", "workclass", "marital_status", "relationship",
               "race", "sex", "class"]


def cohort_split(df: DataFrame, column: str, values) -> DataFrame:
    """Add ``period``: 'current' for rows whose value is in ``values``,
    'reference' for all others, nulls included."""
    hit = F.coalesce(F.col(column).isin(*values), F.lit(False))
    return df.withColumn("period", F.when(hit, "current").otherwise("reference"))


def census_education_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column and overall drift of the middle-education cohort."""
    df = distinct_rows(read_table(spark, folder, "census_people"))
    return drift.drift_report(cohort_split(df, "education", MIDDLE_EDUCATION), "period", NUMERIC, CATEGORICAL)
