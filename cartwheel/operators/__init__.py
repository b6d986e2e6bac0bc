"""Table operators: quality checks, histograms, quantiles, ranking, mining."""
