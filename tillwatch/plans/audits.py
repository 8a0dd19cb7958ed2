"""Data quality and load completeness audits for warehouse operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import audits
from tillwatch.plans.dataset import Dataset
from tillwatch.schemas import FEEDS, TRANSACTIONS
from tillwatch.warehouse import tables


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, not-null and length constraint violations in each source and staging table."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_constraints(
        dataset.sources, {feed: dataset.staged(feed) for feed in FEEDS}
    )


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the load log with staging per feed and day to find missing, empty, unrecorded and duplicate loads."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_loads(
        {feed: dataset.staged(feed) for feed in FEEDS},
        dataset.table(tables.FILE_LOAD_LOG),
    )


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's transaction arrivals by file date, to help decide how long to wait for late data."""
    return audits.compute_arrival_curve(Dataset(spark, data_dir).transactions)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that were resent with different values, which the fact table silently ignored."""
    return audits.find_ignored_corrections(
        Dataset(spark, data_dir).staged(TRANSACTIONS)
    )


def unlinked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan transactions, which bypass every fraud rule because their card, account or client is missing."""
    dataset = Dataset(spark, data_dir)
    return audits.find_orphan_transactions(dataset.transactions, dataset.dimensions)
