"""DataFrame-to-DataFrame operators, grouped by the analysis they serve."""
