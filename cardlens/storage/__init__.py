"""Storage for results and intermediate tables."""
