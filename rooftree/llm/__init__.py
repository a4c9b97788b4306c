"""Text preprocessing for language model training: cleaning, deduplication, mixing and formatting.

Operators take a DataFrame with `doc_id` and `text` and read no other columns unless documented, so extra columns
may have any name. Null text is treated as empty, documents are always processed in full, and empty input produces
an empty result. Nothing else in the library depends on this package.
"""
