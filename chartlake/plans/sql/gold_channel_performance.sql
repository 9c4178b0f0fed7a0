SELECT channel_title, total_videos, total_views, total_likes FROM channels
