-- Carted pairs without a buy in the hour of their latest cart event or later.
WITH r AS (SELECT *, strptime(time, '%Y-%m-%d %H') AS ts FROM shop_actions),
p AS (
    SELECT user_id, item_id, max(ts) FILTER (WHERE behavior_type = 3) AS carted_at,
        max(ts) FILTER (WHERE behavior_type = 4) AS bought_at, max(ts) AS last_seen
    FROM r GROUP BY user_id, item_id
)
SELECT user_id, item_id, carted_at, last_seen FROM p
WHERE carted_at IS NOT NULL AND (bought_at IS NULL OR bought_at < carted_at)
