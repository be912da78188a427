"""Training-text operators: scoring, sharding, deduplication, formatting, packing, cleaning.

Each module holds one operator with its own general interface. Texts are processed
whole, null texts count as empty, and results carry the document id next to the
operator's columns. Nothing outside this package imports it.
"""
