"""Table operators: catalog joins, filters, keyed deduplication, ordering, union."""
