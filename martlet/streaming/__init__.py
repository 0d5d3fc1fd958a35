"""Structured Streaming versions of the ledger and sales feeds."""
