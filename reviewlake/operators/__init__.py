"""Reusable DataFrame operators: filters, joins, aggregates, ordering, sets and sketches."""
