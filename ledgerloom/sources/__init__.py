"""Data sources and storage: feeds, CSV deliveries and stored tables."""
