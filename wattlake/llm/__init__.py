"""Text corpus preparation for language model training: extraction, archiving, filtering, deduplication and mixing.

Nothing else in the library depends on this package. Its operators take and return DataFrames with
the column names used in :mod:`wattlake.llm.queries`; rename your columns to match before calling them.
"""
