"""DataFrame-to-DataFrame operators: deduplication, history merge, facts, spatial joins, aggregates."""
