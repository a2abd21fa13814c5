"""DataFrame -> DataFrame steps: round dating, baselines, running records, reconciliation, statistics, checks."""
