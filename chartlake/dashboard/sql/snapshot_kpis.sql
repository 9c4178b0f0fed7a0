WITH today AS (SELECT * FROM named_entries WHERE ingestion_date = (FROM newest))
SELECT selection, coalesce(sum(view_count), 0)::BIGINT AS total_views,
       coalesce(sum(like_count), 0)::BIGINT AS total_likes, count(video_id) AS trending_videos,
       format('{:,}', total_views) AS views_label, format('{:,}', total_likes) AS likes_label
FROM (VALUES ('default'), ('empty'), ('chosen')) AS selections (selection)
LEFT JOIN today ON CASE selection
    WHEN 'default' THEN category_name IS NOT NULL
    WHEN 'chosen' THEN category_name IN ('Songs', 'Games', 'D.I.Y.')
    ELSE true
END
GROUP BY selection
