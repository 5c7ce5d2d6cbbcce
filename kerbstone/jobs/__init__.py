"""Jobs that modify stored tables or models. Each is safe to interrupt at any point and rerun."""
