"""Operators for building and cleaning text corpora, and the queries that apply them."""
