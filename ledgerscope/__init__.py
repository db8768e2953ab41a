"""Ledger risk analytics on Apache Spark: load, validate, score, export and review."""

__version__ = "0.1.0"
