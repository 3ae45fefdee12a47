"""augur: predictive analytics on Spark DataFrames.

Profiling, feature preparation, reproducible splitting, feature selection,
model fitting, evaluation, drift monitoring and streaming intake, written as
Spark jobs so that the heavy work runs on executors and only small summaries
(statistics, coefficients, fitted trees) ever reach the driver.
"""

__version__ = "0.1.0"
