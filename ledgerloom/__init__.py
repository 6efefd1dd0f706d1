"""A finance data mart for subscription businesses, built on Apache Spark."""

__version__ = "0.2.0"
