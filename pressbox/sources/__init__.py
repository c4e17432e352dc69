"""Readers and writers: input tables, landed JSON responses, the season store and CSV files."""
