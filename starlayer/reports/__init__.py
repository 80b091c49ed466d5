"""Analytical reports on the star schema. Sums ignore nulls and return 0 when there are no non-null values."""
