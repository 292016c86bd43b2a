"""Text corpus preparation for language-model training: filtering, deduplication, search, formatting and packing.

Nothing else in the library depends on this subpackage. See README.md in this folder for usage.
"""
