"""Operators for preparing language-model training data: quality, licences, duplicates, packing, scoring."""
