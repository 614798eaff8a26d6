"""Batch jobs for the raw, curated and delivery layers."""
