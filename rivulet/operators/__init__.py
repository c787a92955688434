"""DataFrame to DataFrame steps: word counts, windows, running totals, tagged records, joins."""
