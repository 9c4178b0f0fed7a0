WITH counts AS (
    SELECT region_code, tag,
           count(DISTINCT video_id) FILTER (age BETWEEN 0 AND 6) AS recent_videos,
           count(DISTINCT video_id) FILTER (age BETWEEN 7 AND 13) AS earlier_videos,
           recent_videos - earlier_videos AS gain
    FROM (SELECT *, (FROM newest) - ingestion_date AS age, unnest(tag_set) AS tag FROM entries)
    GROUP BY region_code, tag
)
SELECT region_code,
       (row_number() OVER (PARTITION BY region_code ORDER BY gain DESC, tag))::INT AS place,
       tag, recent_videos, earlier_videos, gain
FROM counts WHERE gain > 0
QUALIFY place <= 20
