"""Operators that prepare text for language-model training: quality rules, line and
document deduplication, personal data and secrets, licenses, URL rules, nearest
neighbours, tokenising and packing. Nothing outside this package imports it."""
