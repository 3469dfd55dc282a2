"""Column expressions: date windows, validity rules, target conformance, CSV text."""
