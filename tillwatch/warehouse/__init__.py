"""Warehouse table definitions and catalog access."""

from tillwatch.warehouse.catalog import Warehouse
from tillwatch.warehouse.tables import Table

__all__ = ["Table", "Warehouse"]
