"""Column expressions and small DataFrame helpers shared by many jobs."""
