"""Operators that turn a document collection into training data.

Each module holds one operator and the job that applies it to a folder of
tables: size-bounded shards, near and exact duplicates, repeated passages,
toxicity, language, quality rules, source mixing, web archives and tokens.
Nothing else in the library depends on this subpackage.
"""
