"""Spark jobs that transform a weather network's JSON feeds into validated, analysis-ready tables."""

__version__ = "0.1.0"
