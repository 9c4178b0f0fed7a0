"""Forecasting, estimation and clustering models, all trained on Spark.

The supervised models hold out the last seven dates and return the actual value alongside each
prediction, so that every run reports its own accuracy.
"""
