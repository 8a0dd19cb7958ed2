"""A card-transaction warehouse with daily fraud detection, built on PySpark."""

__version__ = "0.1.0"
