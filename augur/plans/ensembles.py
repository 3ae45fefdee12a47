"""Ensembles that predict a member's segment: boosted stumps, and a blend of five classifiers."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.core.session import stored
from augur.operators import adaboost, models
from augur.operators.encode import scaling_stats, standardize
from augur.operators.neighbors import knn_grid
from augur.plans.members import KEY, LABEL, SEGMENTS, member_three_way_split, model_frame
from augur.plans.similarity import nearest_vote

SEED = 42
BASES = ("logistic", "tree", "boosted", "nearest", "forest")


def segment_rows(spark: SparkSession, folder: str, fitted: list[str]) -> DataFrame:
    """Complete members as ``(member_id, split, label, features)``.

    Features are standardized by the statistics of the splits in ``fitted``; labels count the
    segments from 0. The rows are written once, as many fits and the final scoring read them.
    """
    wide, names = model_frame(spark, folder)
    rows = wide.join(member_three_way_split(spark, folder, SEED), KEY)
    scaled = standardize(rows, names, scaling_stats(rows.where(F.col("split").isin(fitted)), names))
    code = F.array_position(F.array(*[F.lit(s) for s in SEGMENTS]), F.col(LABEL)) - 1
    data = models.assemble(scaled.withColumn("_code", code), [f"z_{n}" for n in names], "_code", keep=[KEY, "split"])
    # Fits then agree on the number of classes even if their rows lack one.
    classes = {"ml_attr": {"type": "nominal", "num_vals": len(SEGMENTS)}}
    return stored(data.withColumn("label", F.col("label").alias("label", metadata=classes)), "segment_rows")


def segment_name(code) -> F.Column:
    """The segment that a label stands for."""
    return F.element_at(F.array(*[F.lit(s) for s in SEGMENTS]), F.col(code).cast("int") + 1)


def member_adaboost(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of the test members by 50 boosted stumps fitted to all others."""
    rows = models.training_rows(segment_rows(spark, folder, ["train", "validation"]))
    stumps = adaboost.fit(rows.where("split <> 'test'"), len(SEGMENTS), rounds=50)
    rows.unpersist()
    said = adaboost.predict(rows.where("split = 'test'"), stumps, len(SEGMENTS), "said")
    return said.select(KEY, segment_name("label").alias("actual"), segment_name("said").alias("predicted"))


def base_predictions(rows: DataFrame) -> DataFrame:
    """Predictions of the five bases, fitted to the train rows, for all others: one column each."""
    train, others = rows.where("split = 'train'"), rows.where("split <> 'train'")
    fitted = {
        "logistic": LogisticRegression(),
        "tree": DecisionTreeClassifier(seed=SEED),
        "forest": RandomForestClassifier(numTrees=10, seed=SEED),
    }
    out = others
    for name, estimator in fitted.items():
        out = estimator.setPredictionCol(name).fit(train).transform(out).drop("rawPrediction", "probability")
    stumps = adaboost.fit(train, len(SEGMENTS), rounds=50)
    out = adaboost.predict(out, stumps, len(SEGMENTS), "boosted")

    def points(part: DataFrame) -> DataFrame:
        return part.select(F.col(KEY).alias("id"), vector_to_array("features").alias("v"))

    near = knn_grid(points(train), 5, queries=points(others), exclude_self=False)
    vote = nearest_vote(near, train.select(F.col(KEY).alias("neighbour_id"), F.col("label").alias("class")))
    return out.join(vote.select(F.col("query_id").alias(KEY), F.col("predicted").alias("nearest")), KEY)


def member_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of the test members by a logistic model of what five classifiers say.

    The classifiers are fitted to the train members, the logistic model to their predictions for
    the validation members, which none of them has seen.
    """
    rows = models.training_rows(segment_rows(spark, folder, ["train"]))
    said = stored(base_predictions(rows).select(KEY, "split", "label", *BASES), "member_blend")
    rows.unpersist()
    marks = {f"{b}_{c}": (F.col(b) == c).cast("double") for b in BASES for c in range(len(SEGMENTS))}
    votes = models.assemble(said.withColumns(marks), list(marks), "label", keep=[KEY, "split", *BASES])
    meta = LogisticRegression(family="multinomial").fit(votes.where("split = 'validation'"))
    return meta.transform(votes.where("split = 'test'")).select(
        KEY, segment_name("label").alias("actual"), segment_name("prediction").alias("predicted"),
        F.array(*[segment_name(b) for b in BASES]).alias("bases"))
