WITH weeks AS (
    SELECT DISTINCT channel_id, date_trunc('week', ingestion_date)::DATE AS week
    FROM entries WHERE channel_id IS NOT NULL
),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY first_week) AS cohort_size
    FROM (SELECT channel_id, min(week) AS first_week FROM weeks GROUP BY ALL)
)
SELECT first_week, ((week - first_week) // 7)::INT AS weeks_later, count(*) AS channels,
       count(*) / any_value(cohort_size) AS retained_share
FROM weeks JOIN cohorts USING (channel_id)
GROUP BY ALL
