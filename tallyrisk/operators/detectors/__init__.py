"""Distributed anomaly detectors over standardised subscriber profiles."""
