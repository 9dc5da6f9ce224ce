"""Tests for seqferry. All samples, sequences and replies they build are synthetic."""
