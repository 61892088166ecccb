"""DataFrame operators: staging, survivorship, golden-table maintenance, reports."""
