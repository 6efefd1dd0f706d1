"""Share breakdowns, trends, forecasts, revenue bridges and narrative summaries."""
