"""Vendor master data warehouse on Apache Spark."""
