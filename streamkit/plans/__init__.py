"""Ready jobs over the project's tables, each a function of (spark, folder) returning a DataFrame."""
