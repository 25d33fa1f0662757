"""DataFrame transformations that process all locations and dates at once. They never modify stored tables."""
