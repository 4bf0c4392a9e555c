"""Column expressions: strict JSON, UTC time, the wire format, synthetic values and display text."""
