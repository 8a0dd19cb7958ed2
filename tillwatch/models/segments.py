"""K-means segmentation of cards by usage pattern."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.schemas import REJECT
from tillwatch.session import run_concurrently, written

USAGE_FEATURES = {
    "log_amt": "avg(log1p(abs(double(amt))))",
    "withdraw_share": "avg(int(oper_type <=> 'WITHDRAW'))",
    "reject_share": f"avg(int(oper_result <=> '{REJECT}'))",
    "night_share": "avg(int(hour(trans_date) < 6))",
}


def build_card_features(
    transactions_df: DataFrame, min_transactions: int = 10
) -> DataFrame:
    """Compute usage features for each card that has enough transactions with a non-null timestamp and amount."""
    return (
        transactions_df.dropna(subset=["card_num", "trans_date", "amt"])
        .groupBy("card_num")
        .agg(
            F.expr("count(*) AS uses"),
            *[F.expr(f"{expr} AS {name}") for name, expr in USAGE_FEATURES.items()],
        )
        .filter(F.col("uses") >= min_transactions)
        .drop("uses")
    )


def fit(
    features_df: DataFrame, num_segments: int = 4, num_seeds: int = 3
) -> PipelineModel:
    """Standardise the features, fit k-means once per seed and keep the model with the lowest training cost."""
    assembler = VectorAssembler(inputCols=list(USAGE_FEATURES), outputCol="habits")
    scaler = StandardScaler(inputCol="habits", outputCol="features", withMean=True)
    scaling_model = Pipeline(stages=[assembler, scaler]).fit(features_df)
    scaled_df = scaling_model.transform(features_df)
    # Spark's block solver fails when there are fewer distinct cards than segments.
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=100,
            tol=5e-3,
            solver="row",
            predictionCol="segment",
        )
        for seed in range(num_seeds)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        [partial(estimator.fit, scaled_df) for estimator in estimators],
    )
    return PipelineModel(
        [
            *scaling_model.stages,
            min(models, key=lambda model: model.summary.trainingCost),
        ]
    )


def segment_cards(
    transactions_df: DataFrame, model_path: str, num_segments: int = 4
) -> DataFrame:
    """Return each card's features and ``segment``, saving the scaler and centroids to a new ``model_path``."""
    features_df = written(build_card_features(transactions_df), "habits")
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    model = fit(features_df, num_segments)
    model.save(model_path)
    return model.transform(features_df).select(*features_df.columns, "segment")
