"""DataFrame operators: records, aggregates, running scans, keyed state and graphs."""
