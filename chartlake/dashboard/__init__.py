"""Dashboard datasets, computed with Spark from the gold tables."""
