"""Row-level expressions: each function takes columns and returns a column."""
