-- Per category: users and events per behaviour, buy ratios and recent buyer share.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
),
hc AS (SELECT * FROM h WHERE item_id IN (SELECT item_id FROM catalog_rows)),
c AS (
    SELECT item_category,
        count(DISTINCT user_id) AS users,
        count(*) FILTER (WHERE behavior_type = 1) AS n_click,
        count(DISTINCT user_id) FILTER (WHERE behavior_type = 1) AS users_click,
        count(*) FILTER (WHERE behavior_type = 3) AS n_cart,
        count(DISTINCT user_id) FILTER (WHERE behavior_type = 3) AS users_cart,
        count(*) FILTER (WHERE behavior_type = 4) AS n_buy,
        count(DISTINCT user_id) FILTER (WHERE behavior_type = 4) AS users_buy,
        count(DISTINCT user_id) FILTER (WHERE behavior_type = 4 AND a < 72) AS b72,
        count(DISTINCT user_id) FILTER (WHERE a < 72) AS a72,
        count(DISTINCT user_id) FILTER (WHERE behavior_type = 4 AND a < 168) AS b168,
        count(DISTINCT user_id) FILTER (WHERE a < 168) AS a168
    FROM hc GROUP BY item_category
)
SELECT item_category, users, n_click, users_click, n_cart, users_cart, n_buy, users_buy,
    n_buy / (n_click + 1) AS buy_per_click,
    users_buy / (users_click + 1) AS buyer_per_clicker,
    n_buy / (n_cart + 1) AS buy_per_cart,
    users_buy / (users_cart + 1) AS buyer_per_carter,
    coalesce(b72 / nullif(a72, 0), 0.0) AS buyer_share_lt72h,
    coalesce(b168 / nullif(a168, 0), 0.0) AS buyer_share_lt168h
FROM c
