"""DataFrame-to-DataFrame operators: typing, quality rules, joins, aggregates."""
