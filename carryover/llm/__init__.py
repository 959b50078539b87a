"""Text preprocessing for language model training: filtering, deduplication, tokenisation and packing.

The operators take documents as a DataFrame with an integer `doc_id` column and a string `text` column.
Nothing else in the library depends on this package.
"""
