"""Data quality checks: the quality gate before Gold, constraints, reconciliation and profiling."""
