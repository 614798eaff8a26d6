"""Input log readers and storage for published tables."""
