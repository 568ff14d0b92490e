"""Operators for preparing text corpora: scoring, de-duplication, scans, packing and search."""
