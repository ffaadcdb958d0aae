"""Jobs composed from the operators: ingestion, refreshes, dashboard, queries."""
