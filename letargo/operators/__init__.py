"""DataFrame-to-DataFrame operators: deduplication, joins, aggregates, ordering."""
