"""Cleaning, features, scoring and monitoring for card transactions on Apache Spark."""

__version__ = "0.2.0"
