-- Whether each range-scaled pair column at 2014-12-17 00 is free of nulls (a zero range makes it null).
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-17 00:00:00') AS a
    FROM shop_actions
    WHERE time < '2014-12-17 00' AND item_id IN (SELECT item_id FROM catalog_rows)
),
pc AS (
    SELECT user_id, item_id,
        count(*) FILTER (WHERE behavior_type = 1) AS n_click,
        count(*) FILTER (WHERE behavior_type = 2) AS n_collect,
        count(*) FILTER (WHERE behavior_type = 3) AS n_cart,
        count(*) FILTER (WHERE behavior_type = 4) AS n_buy,
        coalesce(min(a) FILTER (WHERE behavior_type = 1), 720) AS last_click,
        coalesce(min(a) FILTER (WHERE behavior_type = 2), 720) AS last_collect,
        coalesce(min(a) FILTER (WHERE behavior_type = 3), 720) AS last_cart,
        coalesce(min(a) FILTER (WHERE behavior_type = 4), 720) AS last_buy
    FROM h GROUP BY user_id, item_id
),
r AS (SELECT
    max(n_click) - min(n_click) AS n_click,
    max(n_collect) - min(n_collect) AS n_collect,
    max(n_cart) - min(n_cart) AS n_cart,
    max(n_buy) - min(n_buy) AS n_buy,
    max(last_click) - min(last_click) AS last_click,
    max(last_collect) - min(last_collect) AS last_collect,
    max(last_cart) - min(last_cart) AS last_cart,
    max(last_buy) - min(last_buy) AS last_buy
FROM pc)
SELECT 'n_click' AS feature, CAST(1 AS INTEGER) AS position, n_click <> 0 AS kept FROM r
UNION ALL
SELECT 'n_collect' AS feature, CAST(2 AS INTEGER) AS position, n_collect <> 0 AS kept FROM r
UNION ALL
SELECT 'n_cart' AS feature, CAST(3 AS INTEGER) AS position, n_cart <> 0 AS kept FROM r
UNION ALL
SELECT 'n_buy' AS feature, CAST(4 AS INTEGER) AS position, n_buy <> 0 AS kept FROM r
UNION ALL
SELECT 'last_click' AS feature, CAST(5 AS INTEGER) AS position, last_click <> 0 AS kept FROM r
UNION ALL
SELECT 'last_collect' AS feature, CAST(6 AS INTEGER) AS position, last_collect <> 0 AS kept FROM r
UNION ALL
SELECT 'last_cart' AS feature, CAST(7 AS INTEGER) AS position, last_cart <> 0 AS kept FROM r
UNION ALL
SELECT 'last_buy' AS feature, CAST(8 AS INTEGER) AS position, last_buy <> 0 AS kept FROM r
