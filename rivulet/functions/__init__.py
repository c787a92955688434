"""Column expressions: text decoding and tokenizing, time buckets, tagged records."""
