"""Source readers for API pages, snapshot files, bronze items and category lists."""
