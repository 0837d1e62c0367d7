"""Spark jobs that turn saved insider-trading listings into a trade store, reports and digests."""

__version__ = "0.1.0"
