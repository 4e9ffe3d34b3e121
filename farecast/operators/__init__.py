"""Table operators: cleaning, joins, aggregates, splits and regression."""
