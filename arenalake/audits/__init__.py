"""Data quality audits for event delivery and content."""
