WITH sizes AS (
    SELECT region_code, date_trunc('week', ingestion_date)::DATE AS week_start, channel_id,
           count(DISTINCT entry_id) AS size
    FROM entries WHERE channel_id IS NOT NULL GROUP BY ALL
),
differences AS (
    SELECT region_code, week_start, sum(abs(a.size - b.size)) AS difference
    FROM sizes a JOIN sizes b USING (region_code, week_start) GROUP BY ALL
)
SELECT region_code, week_start, count(*) AS channels, sum(size)::BIGINT AS entries,
       list_sum(max(size, 3)) / sum(size) AS top3_share,
       sum(size * size) / (sum(size) * sum(size)) AS hhi,
       any_value(difference) / (2 * count(*) * sum(size)) AS gini
FROM sizes JOIN differences USING (region_code, week_start)
GROUP BY region_code, week_start
