"""Input tables for the fraud rules, and joins that enrich transactions with cardholder and terminal data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rows import full_name
from tillwatch.operators.scd2 import point_in_time_join
from tillwatch.operators.skew import heavy_keys, lookup_join, sized_lookup_join
from tillwatch.schemas import ACCOUNTS, CARDS, CLIENTS, Dimension

UNKNOWN_CITY = "?"

Dimensions = Mapping[Dimension, DataFrame]


@dataclass(frozen=True)
class FraudInputs:
    """The inputs needed to evaluate the fraud rules.

    ``transactions`` has one row per ID and includes ``event_day``. ``holders`` is the output of
    ``build_card_holders``. ``hot_cards`` matches skewed cards whose days must be split into slices.
    ``heavy_cards`` holds the sizes of cards with too many rows for one task across all evaluated days.
    """

    transactions: DataFrame
    terminal_history: DataFrame
    blacklist: DataFrame
    holders: DataFrame
    hot_cards: Column | None
    heavy_cards: Mapping[str, float] = field(default_factory=dict)


def build_card_holders(dimensions: Dimensions, how: str = "inner") -> DataFrame:
    """Return one row per card with its account and client. Unmatched cards are dropped unless ``how`` is 'left'.

    The dimensions are pre-joined so that transactions need only one join.
    """
    cards = dimensions[CARDS].select("card_num", "account_num")
    accounts = dimensions[ACCOUNTS].selectExpr(
        "account_num", "valid_to", "client AS client_id", "true AS has_account"
    )
    clients = dimensions[CLIENTS].select(
        "client_id",
        F.expr("passport_num AS passport"),
        "passport_valid_to",
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
        F.expr("true AS has_client"),
    )
    card_accounts = sized_lookup_join(
        cards, accounts, "account_num", "card_num", how=how
    )
    return sized_lookup_join(card_accounts, clients, "client_id", "card_num", how=how)


def join_card_holders(
    df: DataFrame,
    holders: DataFrame,
    transactions: DataFrame | None = None,
    spread_by: str = "trans_date",
) -> DataFrame:
    """Inner join ``df`` to the cardholders on ``card_num``.

    Skewed cards are detected from the source ``transactions`` to avoid computing ``df`` twice, and their rows
    are salted by ``spread_by``. Without ``transactions``, skew handling is left to adaptive query execution.
    """
    if transactions is None:
        return lookup_join(df, holders, "card_num")
    find_heavy_cards = partial(
        heavy_keys, transactions, "card_num", sample_by="trans_id"
    )
    return sized_lookup_join(
        df, holders, "card_num", spread_by, how="inner", find_heavy=find_heavy_cards
    )


def join_terminal_history(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Join each transaction to the terminal version valid at its timestamp, and add a non-null ``city``."""
    versions = history.withColumnRenamed("terminal_id", "terminal")
    joined = point_in_time_join(
        transactions, versions, "terminal", "trans_date", "trans_id"
    )
    return joined.withColumn("city", F.coalesce("terminal_city", F.lit(UNKNOWN_CITY)))
