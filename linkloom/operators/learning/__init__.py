"""Models that make predictions about vertices from their graph neighbourhood."""
