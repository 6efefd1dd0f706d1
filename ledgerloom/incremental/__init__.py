"""Tables maintained incrementally by merging feed batches and change logs."""
