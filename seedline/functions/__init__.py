"""Column expressions. Nothing in this package reads data or triggers a Spark job."""
