WITH RECURSIVE links AS (
    SELECT DISTINCT channel_id, channel_title FROM entries
    WHERE channel_id IS NOT NULL AND channel_title <> ''
),
reachable AS (
    SELECT DISTINCT channel_id, channel_id AS other FROM entries WHERE channel_id IS NOT NULL
    UNION
    SELECT reachable.channel_id, far.channel_id
    FROM reachable
    JOIN links AS near ON near.channel_id = reachable.other
    JOIN links AS far USING (channel_title)
)
SELECT reachable.channel_id, min(other) AS group_id, count(DISTINCT other) AS group_channels,
       count(DISTINCT channel_title) AS group_titles
FROM reachable LEFT JOIN links ON links.channel_id = reachable.other
GROUP BY 1
