"""Readers and shapers of the delivered inputs: captured responses, CSV files, change stores, seeds, audit log."""
