"""Column builders shared by the jobs.  All are native Spark expressions."""
