"""Storage utilities for intermediate and persistent tables."""
