"""Column expressions: the single source of truth for metrics and business rules shared by jobs."""
