"""Shipment analytics on Spark: from raw tracking messages to validated tables and reports."""

__version__ = "0.1.0"
