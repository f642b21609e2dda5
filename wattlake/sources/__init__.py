"""Readers that parse downloads from the landing zone into DataFrames."""
