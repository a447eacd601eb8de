"""Data sources and storage: landed feeds, the warehouse and the raw archive."""
