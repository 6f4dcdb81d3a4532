"""Spark jobs that curate question-answer data and score, audit and report on language model runs."""

__version__ = "0.1.0"
