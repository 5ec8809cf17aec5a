"""Analytics reports over an input folder. Each report takes ``(spark, source)`` and returns a DataFrame."""
