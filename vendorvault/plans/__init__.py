"""Warehouse jobs and reports, each a function of (spark, input folder)."""
