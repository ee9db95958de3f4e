"""Scans and sinks: landed vendor responses, the stored bar table, writers."""
