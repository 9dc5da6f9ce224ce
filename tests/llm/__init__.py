"""Tests for the corpus operators. All texts, credentials and questions in them are synthetic."""
