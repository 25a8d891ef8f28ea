"""DataFrame operators: filters, latest-row aggregates, semi and anti joins, as-of resampling, the spatial join, keyed merges."""
