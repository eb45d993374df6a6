"""tripflow: vehicle telemetry to trips on Apache Spark.

Readings arrive as ``device;yyyy-MM-dd HH:mm:ss.SSS;speed`` wire lines from a
message topic, a sharded stream or uploaded files.  The package turns them into
typed readings, sets malformed records aside with a reason, drops late and
repeated readings, folds each device's readings into trips and delivers trip
reports to keyed tables and other sinks.  Every transformation is a
``DataFrame -> DataFrame`` function that works on tables and, where Spark
allows it, on streams.
"""

__version__ = "0.1.0"
