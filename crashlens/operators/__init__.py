"""Composable DataFrame operators: filters and projections, grouped aggregates, ranking,
joins and join-size counting, set difference, and latest versions of keyed records."""
