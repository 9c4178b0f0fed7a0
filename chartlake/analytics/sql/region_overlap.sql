WITH arrivals AS (
    SELECT video_id, region_code, min(ingestion_date) AS reached,
           count(*) OVER (PARTITION BY region_code) AS size
    FROM entries WHERE video_id IS NOT NULL GROUP BY video_id, region_code
)
SELECT a.region_code AS region_a, b.region_code AS region_b, count(*) AS shared_videos,
       count(*) / (any_value(a.size + b.size) - count(*)) AS jaccard,
       count(*) FILTER (a.reached < b.reached) AS a_first,
       count(*) FILTER (b.reached < a.reached) AS b_first,
       avg(b.reached - a.reached) AS mean_lead_days
FROM arrivals a JOIN arrivals b ON a.video_id = b.video_id AND a.region_code < b.region_code
GROUP BY 1, 2
