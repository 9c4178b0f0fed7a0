SELECT DISTINCT ingestion_date, delay_days,
       count(*) OVER (PARTITION BY ingestion_date, delay_days) AS row_count,
       coalesce(sum(view_count) OVER (PARTITION BY ingestion_date, delay_days), 0)::BIGINT
           AS total_views,
       cume_dist() OVER (PARTITION BY ingestion_date ORDER BY delay_days) AS landed_share
FROM (SELECT *, (landed_at::DATE - ingestion_date)::INT AS delay_days FROM entries)
