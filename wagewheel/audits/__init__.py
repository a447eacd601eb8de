"""Data quality audits for source feeds, load history and cross-layer reconciliation."""
