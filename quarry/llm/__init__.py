"""Operators for preparing text corpora: scoring, de-duplication, mixing, packing, archives and search."""
