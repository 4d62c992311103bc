"""Ready-made jobs over the event tables; each takes (spark, base folder) and returns a DataFrame."""
