"""Operators that prepare a text corpus for training language models.

Each operator documents its required columns, usually ``doc_id`` and ``text``. Unless stated
otherwise, null text is treated as empty, rows with a null id are ignored, empty input produces
empty output, and extra columns are ignored regardless of their names.
"""
