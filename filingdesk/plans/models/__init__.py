"""Models trained on aggregated trade history and scored with native Spark expressions."""
