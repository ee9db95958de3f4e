"""Structured Streaming jobs over landed responses.

Responses are read as file streams in landing order. Every job writes through
a file sink with a checkpoint, so a restart resumes after the last committed
batch and no batch is written twice. Derived state (counts, the merged bar
table, the live board) is kept in append-only tables; readers take the
newest committed version.
"""
