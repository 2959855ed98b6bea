"""Patient monitoring on Apache Spark: sensor readings, alerts, notifications and models."""

__version__ = "0.1.0"
