"""Sources and sinks: databases, Parquet exports and the data lake layers."""
