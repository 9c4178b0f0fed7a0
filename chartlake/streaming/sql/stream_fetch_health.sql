SELECT time_bucket(INTERVAL 10 MINUTE, logged_at) AS window_start, count(*) AS answers,
       count(*) FILTER (outcome = 'no_response') AS no_response,
       count(*) FILTER (outcome = 'http_error') AS http_error,
       count(*) FILTER (outcome = 'bad_json') AS bad_json,
       avg((outcome NOT IN ('continues', 'complete'))::INT) AS failure_share
FROM logged_pages GROUP BY ALL
