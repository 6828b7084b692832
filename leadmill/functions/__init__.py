"""Column expressions for business rules shared by all jobs."""
