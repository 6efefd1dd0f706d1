"""Customer analytics: buyer activity, revenue concentration and return on acquisition spend."""
