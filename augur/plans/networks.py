"""Feed-forward networks: the bankruptcy classifier and the customer-segment classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.core.hashing import uniform
from augur.core.session import new_version, work_dir
from augur.operators import metrics, network
from augur.plans import members
from augur.plans.firm_models import SEED, feature_list
from augur.plans.firms import KEY, LABEL, complete_reports, firm_stratified_holdout

ALARM = 0.8822


def _history(spark: SparkSession, model: network.Model, name: str, columns: str, rows: list[tuple]) -> DataFrame:
    """One row per epoch, also written as a table named after the job."""
    rows = [(i, *row, i == model.best_epoch) for i, row in enumerate(rows, 1)]
    path = new_version(spark, f"{name}_history")
    out = spark.createDataFrame(rows, f"epoch int, {columns}, is_best boolean")
    out.write.parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def bankruptcy_network_train(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch history of the bankruptcy network on complete reports.

    Two hidden layers of 32 units; the rare class counts as much more in the loss as it is rarer.
    Training stops after ten epochs without a lower validation loss. State is kept after every
    epoch, so a run that was stopped goes on with the next one.
    """
    df = complete_reports(spark, folder).join(firm_stratified_holdout(spark, folder, SEED), KEY)
    train, valid = df.where("split = 'train'"), df.where("split = 'test'")
    healthy, bankrupt = train.agg(F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)).first()
    settings = network.Settings(classes=2, hidden=(32, 32), dropout=0.1285, decay=0.00176, rate=0.000156, cosine=True,
                                epochs=200, patience=10, batch=32, weights=(1.0, healthy / max(bankrupt, 1)), seed=SEED)
    model = network.fit(train, valid, feature_list(spark, folder, "nn_features"), LABEL, KEY, settings,
                        work_dir(spark, "bankruptcy_network"), threshold=ALARM)
    rows = []
    for train_loss, loss, rate, _, false_alarms, missed, found in model.history:
        rows.append((train_loss, loss, 2 * found / max(2 * found + false_alarms + missed, 1), rate))
    return _history(spark, model, "bankruptcy_network", "train_loss double, val_loss double, val_f1 double, lr double", rows)


def _segment_network(spark: SparkSession, folder: str) -> tuple[network.Model, DataFrame]:
    """The segment network and the members it was not trained on.

    A third of the members is for testing, a fifth of the others for early stopping.
    """
    wide, features = members.model_frame(spark, folder)
    wide = wide.withColumn("_class", F.array_position(F.lit(members.SEGMENTS), F.col(members.LABEL)).cast("int") - 1)
    fitted = wide.where(uniform(SEED, members.KEY) >= 0.33)
    inner = uniform(SEED, F.lit("validation"), members.KEY)
    settings = network.Settings(classes=4, hidden=(32, 32), rate=0.005, epochs=500, patience=50, seed=SEED)
    model = network.fit(fitted.where(inner >= 0.2), fitted.where(inner < 0.2), features, "_class", members.KEY, settings,
                        work_dir(spark, "segment_network"))
    return model, wide.where(uniform(SEED, members.KEY) < 0.33)


def member_segment_network(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch history of the customer-segment network, with validation loss and accuracy."""
    model, _ = _segment_network(spark, folder)
    rows = [(h[0], h[1], sum(h[3::5]) / max(sum(h[3:]), 1)) for h in model.history]
    return _history(spark, model, "segment_network", "train_loss double, valid_loss double, valid_acc double", rows)


def member_segment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 per segment of the network's predictions for the test members."""
    model, test = _segment_network(spark, folder)
    scored = model.score(test, [members.LABEL])
    best = F.array_position("probabilities", F.array_max("probabilities")).cast("int")
    scored = scored.withColumn("predicted", F.element_at(F.lit(members.SEGMENTS), best))
    return metrics.classification_report(scored, members.LABEL, "predicted", members.SEGMENTS)
