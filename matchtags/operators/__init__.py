"""Generic DataFrame operators: filters, mention expansion, aggregates, ranking and graphs."""
