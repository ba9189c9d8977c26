"""Statistical models of the market. Each is fitted on the full dataset and returns its results."""
