"""Retail demand modelling and competitor-based pricing on Apache Spark."""

__version__ = "0.1.0"
