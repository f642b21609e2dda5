"""Load and query planning: load policies, dataset updates, work lists and data requests."""
