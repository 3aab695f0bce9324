"""Column expressions used by the jobs; all are native Spark functions."""
