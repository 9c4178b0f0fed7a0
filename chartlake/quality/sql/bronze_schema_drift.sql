WITH own_fields AS (
    SELECT ingestion_date, file_id, item_no, field.key AS field_path, field.type, field.value
    FROM file_items, json_each(item) AS field
),
fields AS (
    SELECT ingestion_date, file_id, item_no, field_path, type FROM own_fields
    UNION ALL
    SELECT ingestion_date, file_id, item_no, field_path || '.' || child.key, child.type
    FROM own_fields AS parent, json_each(parent.value) AS child
    WHERE parent.type = 'OBJECT'
)
SELECT ingestion_date, field_path,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(DISTINCT (file_id, item_no)) AS item_count, count(DISTINCT file_id) AS file_count,
       item_count / any_value(items) AS item_share
FROM fields
JOIN (SELECT ingestion_date, count(*) AS items FROM file_items GROUP BY ALL) USING (ingestion_date)
GROUP BY 1, 2, 3
