"""Fieldmeter: ingest, clean, validate, store and model sensor fleet readings on Spark."""

__version__ = "0.1.0"
