WITH runs AS (SELECT run_id, chart_id, make_timestamp(epoch_us(run_ts)) AS run_ts FROM ingest_runs)
SELECT runs.run_id, chart_id, run_ts, count(page_no) AS timely_pages
FROM runs LEFT JOIN logged_pages ON logged_pages.run_id = runs.run_id
    AND logged_at BETWEEN run_ts AND run_ts + INTERVAL 10 MINUTE
GROUP BY 1, 2, 3
HAVING count(*) FILTER (outcome = 'complete') = 0
