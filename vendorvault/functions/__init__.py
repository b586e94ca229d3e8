"""Column-level cleansing rules, built from Spark SQL functions."""
