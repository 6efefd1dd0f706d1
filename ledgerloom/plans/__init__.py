"""The batch jobs: extract, transform, analysis, and the daily run that chains them."""
