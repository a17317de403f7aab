"""Text corpus preparation for language model training: cleaning, deduplication, tokenization and data layout.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. Both are nullable, and
duplicate rows are allowed. Operators that add columns overwrite those with the same name and preserve the rest.
Nothing else in the library depends on this package.
"""
