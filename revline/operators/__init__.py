"""Table-level operators: DataFrame in, DataFrame out, all keyed by account_id."""
