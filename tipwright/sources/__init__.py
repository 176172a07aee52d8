"""Readers that turn stored objects and tables into the pipeline's DataFrames."""
