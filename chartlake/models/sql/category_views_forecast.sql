WITH points AS (
    SELECT region_code, category_name, ingestion_date - (FROM newest) AS day,
           ln(1 + sum(view_count)) AS level
    FROM named_entries WHERE category_name IS NOT NULL AND view_count IS NOT NULL
    GROUP BY region_code, category_name, ingestion_date
),
lines AS (
    SELECT region_code, category_name, count(*)::INT AS fitted_days,
           regr_slope(level, day) AS slope, regr_intercept(level, day) AS intercept,
           unnest(range(1, 8))::INT AS ahead
    FROM points GROUP BY region_code, category_name HAVING count(*) >= 7
)
SELECT region_code, category_name, (FROM newest) + ahead AS forecast_date, fitted_days,
       exp(slope) AS daily_factor, greatest(exp(intercept + slope * ahead) - 1, 0) AS forecast_views
FROM lines
