SELECT DISTINCT *
FROM order_feed
QUALIFY revision = max(revision) OVER (PARTITION BY line_id)
