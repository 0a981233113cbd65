"""Jobs that read sources, apply the operators and store the results."""
