SELECT p.playlist_id, p.polled_at, count(*) AS responses, count(*) - count(r.page_id) AS unreadable,
    count(k.page_id) AS pages_kept, coalesce(sum(k.item_count), 0)::BIGINT AS item_count,
    coalesce(bool_or(k.is_complete), false) AS is_complete
FROM playlist_pages p
LEFT JOIN {{ readable_pages }} r ON r.page_id = p.page_id
LEFT JOIN {{ kept_pages }} k ON k.page_id = p.page_id
GROUP BY p.playlist_id, p.polled_at
