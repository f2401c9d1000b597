"""Readers for database snapshots, image folders, plain files and ZIP archives."""
