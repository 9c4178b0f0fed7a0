"""Data quality checks for fetches, landed files, entries, reruns and gold tables."""
