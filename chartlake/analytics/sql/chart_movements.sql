WITH days AS (
    SELECT chart_id, ingestion_date,
           lag(ingestion_date) OVER (PARTITION BY chart_id ORDER BY ingestion_date) AS previous_date
    FROM entries GROUP BY chart_id, ingestion_date
),
present AS (
    SELECT chart_id, ingestion_date, video_id, item_no AS place,
           ingestion_date = min(ingestion_date) OVER (PARTITION BY chart_id, video_id) AS is_new
    FROM final_charts JOIN days USING (chart_id, ingestion_date)
    QUALIFY previous_date IS NOT NULL
),
previous AS (
    SELECT days.chart_id, days.ingestion_date, video_id, item_no AS previous_place
    FROM days JOIN final_charts AS list
        ON list.chart_id = days.chart_id AND list.ingestion_date = previous_date
)
SELECT chart_id, ingestion_date, video_id, place, previous_place,
       CASE WHEN place IS NULL THEN 'out' WHEN is_new THEN 'new'
            WHEN previous_place IS NULL THEN 'back' WHEN place < previous_place THEN 'up'
            WHEN place > previous_place THEN 'down' ELSE 'same' END AS movement
FROM present FULL JOIN previous USING (chart_id, ingestion_date, video_id)
