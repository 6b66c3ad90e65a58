-- The kept pages of each playlist's latest complete poll.
SELECT page_id FROM {{ kept_pages }} WHERE is_complete
QUALIFY polled_at = max(polled_at) OVER (PARTITION BY playlist_id)
