"""Structured Streaming versions of the batch plans, for continuously arriving filings.

Filings can arrive years late and must still be included, so no query sets a watermark. State grows
with the number of keys, so use the RocksDB state store, which ``build_session`` configures.
"""
