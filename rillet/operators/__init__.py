"""DataFrame operators: aggregates, ordered running operators, windows, lateness,
changelogs, routing, deduplication, partitioning and user functions."""
