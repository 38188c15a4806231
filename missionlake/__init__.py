"""A Spark lakehouse for rocket-launch records: load, validate, audit and report."""

__version__ = "0.1.0"
