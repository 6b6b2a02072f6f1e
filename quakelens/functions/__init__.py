"""Column functions: times, geometry, distances, tiers and number formats."""
