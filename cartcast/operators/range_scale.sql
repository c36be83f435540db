-- Pair counts and recencies at 2014-12-17 00, each divided by its range (null for a zero range).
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
    CAST(max(n_click) - min(n_click) AS DOUBLE) AS n_click,
    CAST(max(n_collect) - min(n_collect) AS DOUBLE) AS n_collect,
    CAST(max(n_cart) - min(n_cart) AS DOUBLE) AS n_cart,
    CAST(max(n_buy) - min(n_buy) AS DOUBLE) AS n_buy,
    CAST(max(last_click) - min(last_click) AS DOUBLE) AS last_click,
    CAST(max(last_collect) - min(last_collect) AS DOUBLE) AS last_collect,
    CAST(max(last_cart) - min(last_cart) AS DOUBLE) AS last_cart,
    CAST(max(last_buy) - min(last_buy) AS DOUBLE) AS last_buy
FROM pc)
SELECT pc.user_id, pc.item_id,
    pc.n_click / nullif(r.n_click, 0) AS n_click,
    pc.n_collect / nullif(r.n_collect, 0) AS n_collect,
    pc.n_cart / nullif(r.n_cart, 0) AS n_cart,
    pc.n_buy / nullif(r.n_buy, 0) AS n_buy,
    pc.last_click / nullif(r.last_click, 0) AS last_click,
    pc.last_collect / nullif(r.last_collect, 0) AS last_collect,
    pc.last_cart / nullif(r.last_cart, 0) AS last_cart,
    pc.last_buy / nullif(r.last_buy, 0) AS last_buy
FROM pc, r
