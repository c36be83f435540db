-- Per user, the latest hour of each behaviour (null if never).
WITH r AS (SELECT *, strptime(time, '%Y-%m-%d %H') AS ts FROM shop_actions)
SELECT user_id,
    max(ts) FILTER (WHERE behavior_type = 1) AS last_click,
    max(ts) FILTER (WHERE behavior_type = 2) AS last_collect,
    max(ts) FILTER (WHERE behavior_type = 3) AS last_cart,
    max(ts) FILTER (WHERE behavior_type = 4) AS last_buy
FROM r GROUP BY user_id
