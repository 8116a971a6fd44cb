"""DataFrame-to-DataFrame operators: conforming, delivery resolution,
deduplication, joins, revenue aggregates and data tests."""
