"""Batch jobs, grouped by subject.

Each job has two layers: a DataFrame transformation, and an entry point taking ``(spark, data_dir)``
that runs it on the input tables with default parameters. A ``.sql`` file named after the entry
point contains the equivalent SQL query.
"""
