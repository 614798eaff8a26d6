"""Per-station time series and climate summaries."""
