SELECT ingestion_date,
       (row_number() OVER (
           PARTITION BY ingestion_date ORDER BY count(*) DESC, sum(item_no), video_id
       ))::INT AS overall_place,
       video_id, count(*) AS charts, sum(item_no)::BIGINT AS place_sum, min(item_no) AS best_place
FROM final_charts GROUP BY ingestion_date, video_id
QUALIFY overall_place <= 50
