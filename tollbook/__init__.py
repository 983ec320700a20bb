"""Metrics, data quality checks and models for HTTP gateway access logs, built on Apache Spark."""
