"""Readers and writers: the delivery feed, CSV files, the warehouse, JDBC."""
