"""Dashboard series, summaries and models built on the loaded data."""
