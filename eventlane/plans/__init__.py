"""End-to-end batch jobs. Each job is a function of (spark, table folder) returning a DataFrame."""
