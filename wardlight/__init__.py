"""Wardlight: a hospital quality data warehouse and analytics library built on Apache Spark."""
