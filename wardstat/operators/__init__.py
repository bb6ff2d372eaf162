"""DataFrame-to-DataFrame operators: filters, aggregates, rankings and revision merges."""
