"""skyledger: a Spark-native flight warehouse.

Loads monthly on-time flight archives and lookup-file drops, keeps type-2
history of the lookups, derives per-flight window features, builds a star
schema with monthly marts, checks data quality, and serves dashboard measures,
reports and read-only SQL, all as lazy Spark DataFrame plans.
"""

__version__ = "0.1.0"
