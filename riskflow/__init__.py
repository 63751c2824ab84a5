"""Spark jobs for the loan risk model lifecycle: prepare, train, promote, score and monitor."""

__version__ = "0.1.0"
