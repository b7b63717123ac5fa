"""Analytics for wiki change feeds on Apache Spark: ingestion, aggregation, reporting and audits."""

__version__ = "0.2.0"
