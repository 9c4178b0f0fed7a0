"""A Spark lakehouse for daily snapshots of trending-video charts.

Fetched pages are landed as raw JSON (bronze), typed and enriched (silver) and aggregated into
reporting tables (gold). Dashboard panels, quality checks, reports, models and streams build on
those layers.
"""
