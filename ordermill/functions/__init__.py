"""Column expressions: line amounts, measures, calendar fields, labels and row digests."""
