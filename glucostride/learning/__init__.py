"""Machine learning models trained with Spark ML and DataFrame aggregations."""
