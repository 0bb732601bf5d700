"""Column expressions shared by the jobs; all built from Spark SQL built-ins."""
