"""Reports on categories, channels, videos, charts, regions and tags.

Each report takes entries with the silver schema and returns a DataFrame. Windows partitioned by
video, channel or chart run only after the input is aggregated to one row per key and date.
"""
