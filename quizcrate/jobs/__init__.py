"""Batch jobs that write bundles, documents and tables. Each takes its output folder as an argument."""
