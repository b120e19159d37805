"""Row-level Column expressions of the credit domain."""
