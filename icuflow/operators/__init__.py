"""DataFrame operators of the sepsis analytics pipeline."""
