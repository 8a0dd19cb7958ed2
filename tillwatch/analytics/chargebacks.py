"""Use chargebacks as fraud labels to evaluate rules, find compromised terminals and score card risk."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.fraud.report import aggregate_flagged_transactions
from tillwatch.fraud.rules import RULE_NAMES, EvaluationScope
from tillwatch.operators.graph import personalized_pagerank
from tillwatch.operators.skew import lookup_join
from tillwatch.session import written


def with_fraud_label(transactions: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Add an ``is_fraud`` column that is true for transactions with at least one chargeback."""
    fraud_labels = chargebacks.selectExpr("trans_id", "true AS is_fraud").distinct()
    return transactions.join(fraud_labels, "trans_id", "left").fillna(False, "is_fraud")


def compute_rule_precision_recall(labelled: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute transaction-level precision and recall for each rule and for all rules combined ('any')."""
    fraud = labelled.filter("is_fraud").select("trans_id", "is_fraud")
    conditions = {name: f"{name}_alerts > 0" for name in RULE_NAMES}
    conditions["any"] = " OR ".join(conditions.values())
    rule_structs = ", ".join(
        f"struct('{name}' AS rule_name, count_if({condition}) AS flagged, count_if(({condition}) AND is_fraud) AS confirmed)"
        for name, condition in conditions.items()
    )
    return (
        aggregate_flagged_transactions(hits)
        .join(fraud, "trans_id", "full")
        .selectExpr(f"array({rule_structs}) AS rules", "count(is_fraud) AS fraud")
        .selectExpr("inline(rules)", "fraud")
        .selectExpr(
            "* EXCEPT (fraud)",
            "fraud - confirmed AS missed",
            "try_divide(confirmed, flagged) AS precision_rate",
            "try_divide(confirmed, fraud) AS recall_rate",
        )
    )


def find_common_points_of_purchase(
    labelled: DataFrame, exposure_window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find terminals where cards were used shortly before their first fraud, with their share of all cards there."""
    attempts = EvaluationScope().attempts(labelled)
    first_frauds = (
        attempts.filter("is_fraud")
        .groupBy("card_num")
        .agg(F.expr("min(trans_date) AS first_fraud"))
    )
    time_to_fraud = F.expr("first_fraud - trans_date")
    in_exposure_window = (time_to_fraud > F.lit(timedelta(0))) & (
        time_to_fraud <= F.lit(exposure_window)
    )
    return (
        lookup_join(
            attempts.filter("terminal IS NOT NULL"), first_frauds, "card_num", "left"
        )
        .groupBy("terminal", "card_num")
        .agg(F.bool_or(in_exposure_window).alias("is_victim"))
        .groupBy("terminal")
        .agg(F.expr("count_if(is_victim) AS victims"), F.expr("count(*) AS cards"))
        .filter("victims > 0")
        .withColumn("victim_share", F.expr("victims / cards"))
    )


def propagate_risk(
    labelled: DataFrame, iterations: int = 10, restart_probability: float = 0.15
) -> DataFrame:
    """Propagate one unit of ``risk`` from ``defrauded`` cards through shared terminals with personalized PageRank."""
    visits = written(
        labelled.filter("card_num IS NOT NULL")
        .groupBy("card_num", "terminal")
        .agg(F.expr("bool_or(is_fraud) AS is_fraud")),
        "visits",
    )
    cards = written(
        visits.groupBy("card_num")
        .agg(
            F.expr("bool_or(is_fraud) AS defrauded"),
            F.expr("count(terminal) AS terminals"),
        )
        .filter("terminals > 0"),
        "cards",
    )
    defrauded_count = cards.filter("defrauded").count()
    seed_weights = cards.select(
        "card_num",
        (F.col("defrauded").cast("double") / max(defrauded_count, 1)).alias("base"),
    )
    edges = visits.select("card_num", "terminal").dropna()
    weights = personalized_pagerank(
        edges, seed_weights, "card_num", "terminal", iterations, restart_probability
    )
    return cards.join(weights, "card_num").selectExpr(
        "card_num", "defrauded", "weight AS risk"
    )
