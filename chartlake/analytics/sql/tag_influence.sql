WITH RECURSIVE shares AS (
    SELECT tag, other, weight / sum(weight) OVER (PARTITION BY tag) AS share,
           count(DISTINCT tag) OVER () AS tags
    FROM tag_links
),
scores AS (
    SELECT 0 AS step, tag, count(*) AS neighbours, 1 / any_value(tags) AS score
    FROM shares GROUP BY tag
    UNION ALL
    SELECT step + 1, other, count(*), 0.15 / any_value(tags) + 0.85 * sum(score * share)
    FROM scores JOIN shares USING (tag) WHERE step < 10
    GROUP BY step, other
)
SELECT tag, neighbours, score FROM scores WHERE step = 10
