"""End-to-end jobs: scoring runs, calibration, model training and reports."""
