"""Logistic regression model trained on reported fraud to score later payments."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.fraud.evidence import UNKNOWN_CITY, join_terminal_history
from tillwatch.functions.temporal import instant, to_epoch_micros
from tillwatch.operators.running import RunningAggregate, with_running_aggregates
from tillwatch.schemas import REJECT, SUCCESS
from tillwatch.session import written

log = logging.getLogger(__name__)

# Per-card aggregates over the transactions that precede the current one.
_HISTORY_AGGREGATES = {
    "uses": RunningAggregate("1"),
    "located_uses": RunningAggregate(f"int(city != '{UNKNOWN_CITY}')"),
    "uses_in_city": RunningAggregate("1", per=("city",)),
    "sizes": RunningAggregate("size"),
    "uses_1h": RunningAggregate("1", within=timedelta(hours=1)),
    "rejects_1h": RunningAggregate(
        f"int(oper_result = '{REJECT}')", within=timedelta(hours=1)
    ),
}

# Each feature depends only on the transaction, its terminal and the card's prior history.
FEATURES = {
    "size": "size",
    "size_lift": "(uses * size - sizes) / (uses + 1)",
    "is_withdrawal": "oper_type = 'WITHDRAW'",
    "is_inflow": "oper_type IN ('DEPOSIT', 'REFUND')",
    "at_cash_machine": "terminal_type = 'ATM'",
    "at_night": "hour(trans_date) < 6",
    "hours_from_midday": "abs(hour(trans_date) - 13)",
    "city_unknown": f"city = '{UNKNOWN_CITY}'",
    "city_strangeness": f"IF(city = '{UNKNOWN_CITY}', 0, (located_uses - uses_in_city) / (located_uses + 1))",
    "experience": "log1p(uses)",
    "burst": "uses_1h / (uses + 10)",
    "used_recently": "uses_1h > 0",
    "recent_reject_share": "rejects_1h / (uses_1h + 1)",
}


def build_examples(
    labelled_df: DataFrame, terminal_history_df: DataFrame, hot_cards: Column | None
) -> DataFrame:
    """Return the ``label`` and features of each successful transaction with a non-null timestamp."""
    enriched_df = join_terminal_history(
        labelled_df.filter("trans_date IS NOT NULL"), terminal_history_df
    ).selectExpr(
        "*",
        "log1p(least(abs(zeroifnull(amt)), 1e6)) AS size",
        # Transactions with a null card number share no history, so each gets its own window partition.
        "IF(card_num IS NULL, trans_id, NULL) AS alone",
    )
    aggregated_df = with_running_aggregates(
        enriched_df,
        ["card_num", "alone"],
        to_epoch_micros("trans_date"),
        _HISTORY_AGGREGATES,
        hot=hot_cards,
    )
    feature_exprs = [
        f"zeroifnull(double({expr})) AS {name}" for name, expr in FEATURES.items()
    ]
    return aggregated_df.filter(F.col("oper_result") == SUCCESS).selectExpr(
        "trans_id", "trans_date", "int(is_fraud) AS label", *feature_exprs
    )


def train(train_df: DataFrame, model_path: str) -> None:
    """Fit the model and save it to ``model_path``, which must not already exist."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(train_df).save(model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``score`` column with the fraud probability predicted by the saved model."""
    scored_df = PipelineModel.load(model_path).transform(df)
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def area_under_roc(scored_df: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored_df)


def backtest(examples_df: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on the examples before ``cutoff`` and score the rest.

    Writes the model to ``folder/model`` and its ROC AUC on the test period to ``folder/metrics``.
    If the training set does not contain both classes, training is skipped and all scores are 0.5.
    """
    materialized_df = written(
        examples_df.withColumn("is_later", F.col("trans_date") >= instant(cutoff)),
        "examples",
    )
    num_classes_by_split = dict(
        materialized_df.groupBy("is_later").agg(F.count_distinct("label")).collect()
    )
    test_df = materialized_df.filter("is_later")
    if num_classes_by_split.get(False) != 2:
        return test_df.select("trans_id", "label", F.lit(0.5).alias("score"))
    train(materialized_df.filter("NOT is_later"), f"{folder}/model")
    scored_df = score(test_df, f"{folder}/model").select("trans_id", "label", "score")
    auc = area_under_roc(scored_df) if num_classes_by_split.get(True) == 2 else None
    log.info("Area under the ROC curve from %s on: %s", cutoff, auc)
    metric_cols = [
        instant(cutoff).alias("cutoff"),
        F.lit(auc).cast("double").alias("auc"),
    ]
    materialized_df.sparkSession.range(1, numPartitions=1).select(
        *metric_cols
    ).write.json(f"{folder}/metrics")
    return scored_df
