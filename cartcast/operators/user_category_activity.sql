-- Per (user, category): events and distinct items per behaviour over the last 1 and 3 days.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
)
SELECT user_id, item_category,
    count(*) FILTER (WHERE behavior_type = 1 AND a < 24) AS n_click_1d,
    count(*) FILTER (WHERE behavior_type = 2 AND a < 24) AS n_collect_1d,
    count(*) FILTER (WHERE behavior_type = 3 AND a < 24) AS n_cart_1d,
    count(*) FILTER (WHERE behavior_type = 4 AND a < 24) AS n_buy_1d,
    count(DISTINCT item_id) FILTER (WHERE behavior_type = 1 AND a < 24) AS items_click_1d,
    count(DISTINCT item_id) FILTER (WHERE behavior_type = 2 AND a < 24) AS items_collect_1d,
    count(DISTINCT item_id) FILTER (WHERE behavior_type = 3 AND a < 24) AS items_cart_1d,
    count(DISTINCT item_id) FILTER (WHERE behavior_type = 4 AND a < 24) AS items_buy_1d,
    count(*) FILTER (WHERE behavior_type = 1 AND a < 72) AS n_click_3d,
    count(*) FILTER (WHERE behavior_type = 2 AND a < 72) AS n_collect_3d,
    count(*) FILTER (WHERE behavior_type = 3 AND a < 72) AS n_cart_3d,
    count(*) FILTER (WHERE behavior_type = 4 AND a < 72) AS n_buy_3d,
    count(DISTINCT item_id) FILTER (WHERE behavior_type = 1 AND a < 72) AS items_click_3d,
    count(DISTINCT item_id) FILTER (WHERE behavior_type = 2 AND a < 72) AS items_collect_3d,
    count(DISTINCT item_id) FILTER (WHERE behavior_type = 3 AND a < 72) AS items_cart_3d,
    count(DISTINCT item_id) FILTER (WHERE behavior_type = 4 AND a < 72) AS items_buy_3d
FROM h GROUP BY user_id, item_category
