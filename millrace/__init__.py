"""Spark jobs and operators for keyed event logs: telemetry, sales and their message topics."""

__version__ = "0.1.0"
