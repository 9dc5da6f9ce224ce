"""Operators for submitting valid samples to the service."""
