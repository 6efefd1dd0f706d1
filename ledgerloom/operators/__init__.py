"""General-purpose DataFrame operators used by the finance jobs."""
