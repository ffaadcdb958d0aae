"""DataFrame operators: staging, aggregates, windows, marts, checks, reports."""
