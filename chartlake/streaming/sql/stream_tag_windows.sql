SELECT (run_ts::DATE - days_back)::TIMESTAMP AS window_start, tag, count(*) AS appearances,
       min(item_no) AS best_place
FROM (
    SELECT *, unnest([0, 1, 2]) AS days_back
    FROM (SELECT run_ts, item_no, unnest(tag_set) AS tag FROM entries)
)
GROUP BY ALL
