-- Selected columns of four pair tables for pairs present in all of them.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
),
hc AS (SELECT * FROM h WHERE item_id IN (SELECT item_id FROM catalog_rows))
SELECT user_id, item_id,
    count(*) FILTER (WHERE behavior_type = 1) AS n_click,
    count(*) FILTER (WHERE behavior_type = 4) AS n_buy,
    coalesce(min(a) FILTER (WHERE behavior_type = 1), 720) AS last_click,
    coalesce(min(a) FILTER (WHERE behavior_type = 4), 720) AS last_buy,
    count(*) FILTER (WHERE behavior_type = 1 AND a > 0 AND a < 24) AS n_click_day1,
    min(a) AS last_age,
    count(*) FILTER (WHERE behavior_type = 1 AND a <= 240) AS n_click_10d,
    coalesce((count(DISTINCT a // 24) FILTER (WHERE behavior_type = 4 AND a <= 240))
        / nullif(count(DISTINCT a // 24) FILTER (WHERE a <= 240), 0), 0.0) AS buy_day_share_10d
FROM hc GROUP BY user_id, item_id
