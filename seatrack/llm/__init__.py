"""Operators that prepare text for training language models: extract, label, deduplicate, mix and tokenize.

Each operator takes DataFrames and reads only its documented columns, so extra columns never cause conflicts,
regardless of their names. ``seatrack.llm.queries`` applies the operators to the corpus tables in a data directory.
"""
