"""JDBC access to an external database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_ROWS_PER_INSERT = 5000


@dataclass(frozen=True, repr=False)
class Database:
    """A JDBC client that uses up to ``connections`` connections per table.

    ``url`` and ``properties`` may contain credentials, so they are omitted from the repr.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def select(self, query: str, predicates: Sequence[str] = ("1 = 1",)) -> DataFrame:
        """Read the result of a query, with one partition per condition in ``predicates``."""
        properties = {
            "fetchsize": str(_ROWS_PER_INSERT),
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url,
            f"({query}) selected",
            predicates=list(predicates),
            properties=properties,
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        properties = {
            "batchsize": str(_ROWS_PER_INSERT),
            "numPartitions": str(self.connections),
            **self.properties,
        }
        df.write.jdbc(self.url, table, "append", properties)
