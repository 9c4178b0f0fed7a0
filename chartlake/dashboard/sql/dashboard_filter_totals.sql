SELECT ingestion_date, grain,
       CASE WHEN grain LIKE '%region%' THEN region_code END AS region_code,
       CASE WHEN grain LIKE '%category%' THEN category_name END AS category_name,
       coalesce(sum(view_count), 0)::BIGINT AS total_views,
       coalesce(sum(like_count), 0)::BIGINT AS total_likes,
       count(video_id) AS video_count, count(DISTINCT video_id) AS distinct_videos
FROM (SELECT *, unnest(['region_category', 'region', 'category', 'all']) AS grain FROM named_entries)
GROUP BY 1, 2, 3, 4
