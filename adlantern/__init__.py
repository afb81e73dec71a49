"""Advertising campaign reports, audits and analyses built on Apache Spark."""

__version__ = "0.1.0"
