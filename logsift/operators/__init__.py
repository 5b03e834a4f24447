"""DataFrame operators: record typing, distinct lines, mining kernels and drivers, matching, ranking, metrics."""
