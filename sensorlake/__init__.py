"""Sensor-telemetry ingestion and quality checking on Spark.

Modules: ``contract`` (the reading contract), ``functions`` (column
expressions), ``operators`` (DataFrame steps), ``sources`` (readers and
sinks), ``streaming`` (streaming jobs) and ``plans`` (named jobs).
"""

__version__ = "0.1.0"
