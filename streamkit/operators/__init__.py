"""DataFrame operators: parsing, tokenizing, validation, aggregates, windows, ordered aggregates and enrichment."""
