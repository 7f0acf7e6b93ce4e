"""Text corpus preparation for LLM training: extraction, filtering, deduplication, tokenization and archiving.

The operators take and return DataFrames, and `queries` applies each of them to the tables in a data directory. Nothing
else in the library depends on this package.
"""
