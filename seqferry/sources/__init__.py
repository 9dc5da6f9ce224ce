"""Readers that load tables and folders of files into DataFrames."""
