"""General-purpose DataFrame operators designed to handle data skew."""
