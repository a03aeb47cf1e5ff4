"""tallyrisk: subscriber usage risk scoring on Spark.

Sessions are cleaned and profiled per subscriber, profiles are checked
against threshold rules and scored by distributed anomaly detectors, and
the two scores are combined into ALLOW / REVIEW / BLOCK decisions with
period statistics, history lookups and streaming updates.
"""

__version__ = "0.1.0"
