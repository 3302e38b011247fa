"""Structured Streaming jobs.

Each job takes a source feed and a ``StreamRun`` that checkpoints its progress, and appends to its
outputs exactly once across restarts. Each also has a ``(spark, data_dir)`` entry point that
replays the stored tables through it.
"""
