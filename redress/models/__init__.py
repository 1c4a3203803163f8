"""Text models that are trained on Spark, saved to a directory and applied to a text column."""
