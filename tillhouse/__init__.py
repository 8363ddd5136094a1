"""Tillhouse: a retail lakehouse on Spark, from landing files to a star schema and its reports."""

__version__ = "0.1.0"
