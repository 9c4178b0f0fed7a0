SELECT category_name, (row_number() OVER (ORDER BY category_name))::INT AS option_no
FROM named_entries WHERE category_name IS NOT NULL
GROUP BY category_name
