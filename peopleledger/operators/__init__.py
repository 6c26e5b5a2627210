"""Generic DataFrame operators: dedup, keys, joins, merges, history, checks."""
