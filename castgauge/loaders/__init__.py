"""Python API for loading benchmarks and summaries stored outside a data folder."""
