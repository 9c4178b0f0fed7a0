"""Batch jobs that populate the lake: landing, silver, gold, reports and the daily pipeline."""
