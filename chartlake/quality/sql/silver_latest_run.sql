SELECT chart_id, ingestion_date, video_id, run_ts, item_no, view_count, like_count FROM final_charts
