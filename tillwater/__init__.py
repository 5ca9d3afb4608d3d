"""Spark jobs that load an online shop's operational tables into a validated, query-ready lake."""
