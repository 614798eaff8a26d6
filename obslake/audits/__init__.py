"""Data quality audits for feeds, deliveries and sensors."""
