"""Byte-level helpers for reading or writing a single file across multiple tasks."""
