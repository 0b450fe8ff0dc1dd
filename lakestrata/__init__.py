"""lakestrata: layered (bronze, silver, gold) warehouse building blocks on Apache Spark.

Every operator is a plain DataFrame, Spark SQL or Structured Streaming job that runs on
stock Spark. Nothing happens on import; all work uses the caller's SparkSession.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
