"""Text corpus preparation for language model training: cleaning, deduplication and packing.

The operators take a DataFrame with an integer `doc_id` and a `text` column, and ignore the rest. All
treat null text as empty, accept null and duplicate IDs, and return empty output for empty input.
"""
