"""Complete jobs over a folder of stored tables, each taking (spark, folder) and returning a DataFrame."""
