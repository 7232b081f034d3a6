"""conveyor: a PySpark-native data-integration engine.

A job reads sources, rewrites fields with native Spark column expressions, joins
and aggregates in Spark SQL, and loads results with partitioned writes, keyed
merges, sharding and store-specific record layouts.  Every step is an ordinary
``DataFrame -> DataFrame`` function, so Catalyst plans the whole job, in batch
or with Structured Streaming.
"""

__version__ = "0.1.0"
