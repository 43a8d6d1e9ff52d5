"""Behavior analytics and purchase prediction for online shops, on Spark DataFrames."""

__version__ = "0.1.0"
