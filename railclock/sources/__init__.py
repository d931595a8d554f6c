"""Data sources and sinks: input datasets, the data lake and stored tables."""
