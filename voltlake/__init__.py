"""A telemetry lakehouse for electric fleets, built on Spark."""

__version__ = "0.1.0"
