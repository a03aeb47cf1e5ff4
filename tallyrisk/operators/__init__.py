"""DataFrame-in, DataFrame-out operators: profiles, rules, decisions,
summaries, lookups, profiling, validation, incremental selection, quantiles,
supervised training and the anomaly detectors."""
