"""DataFrame-to-DataFrame steps of the month-end books."""
