"""Data quality audits for intake and stored data."""
