WITH support AS (SELECT tag, count(*) AS videos FROM video_tags GROUP BY tag)
SELECT a.tag AS tag_a, b.tag AS tag_b, weight AS pair_videos, a.videos AS videos_a,
       b.videos AS videos_b,
       weight * (SELECT count(DISTINCT video_id) FROM video_tags) / (a.videos * b.videos) AS lift
FROM tag_links
JOIN support AS a ON a.tag = tag_links.tag
JOIN support AS b ON b.tag = tag_links.other
WHERE a.tag < b.tag AND weight >= 3
