SELECT run_id, coalesce(pages_kept, 0) AS pages_kept, coalesce(len(items), 0) AS items_kept,
       coalesce(pages, 0) - coalesce(pages_kept, 0) AS pages_ignored,
       coalesce(stop_reason, 'missing_page') AS stop_reason
FROM ingest_runs
LEFT JOIN run_ends USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS pages FROM logged_pages GROUP BY ALL) USING (run_id)
