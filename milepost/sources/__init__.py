"""Data sources and sinks: tables, text files, CSV files and shared scratch space."""
