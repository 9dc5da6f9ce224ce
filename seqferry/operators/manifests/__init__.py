"""Manifest validation and cross-manifest reports."""
