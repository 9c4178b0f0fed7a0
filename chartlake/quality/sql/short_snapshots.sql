WITH runs AS (
    SELECT chart_id, ingestion_date, run_ts, max(item_no) AS places FROM entries GROUP BY ALL
),
last_runs AS (
    SELECT * FROM runs QUALIFY run_ts = max(run_ts) OVER (PARTITION BY chart_id, ingestion_date)
)
SELECT chart_id, own.ingestion_date, own.run_ts, own.places,
       max(other.places) FILTER (other.ingestion_date = own.ingestion_date) AS longest_that_day,
       max(other.places) AS usual_places
FROM last_runs own JOIN runs other USING (chart_id)
WHERE own.ingestion_date - other.ingestion_date BETWEEN 0 AND 7
GROUP BY 1, 2, 3, 4
HAVING own.places < usual_places
