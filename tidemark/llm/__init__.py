"""Operators for preparing text corpora: duplicate removal, filtering, masking, formatting and mixing."""
