"""Generic DataFrame operators: cleaning, keyed deduplication, joins, top-k, sketches,
sampling and graph algorithms.  None of them knows the retail schema."""
