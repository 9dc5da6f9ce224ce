"""Operators for converting, filtering and summarising reads."""
