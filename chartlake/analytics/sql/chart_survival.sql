WITH stays AS (
    SELECT region_code, (max(ingestion_date) - min(ingestion_date) + 1)::INT AS days,
           max(ingestion_date) = max(chart_end) AS is_censored
    FROM (SELECT *, max(ingestion_date) OVER (PARTITION BY chart_id) AS chart_end FROM entries)
    WHERE video_id IS NOT NULL
    GROUP BY region_code, chart_id, video_id
),
lengths AS (
    SELECT region_code, stay_days, count(*) AS at_risk,
           count(*) FILTER (days = stay_days AND NOT is_censored) AS ended,
           count(*) FILTER (days = stay_days AND is_censored) AS censored
    FROM (SELECT DISTINCT region_code, days AS stay_days FROM stays) JOIN stays USING (region_code)
    WHERE days >= stay_days GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY region_code ORDER BY stay_days) AS survival
FROM lengths
