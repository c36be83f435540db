-- Pair counts and recencies at 2014-12-17 00 standardised by mean and population std (0 if constant).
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
s AS (SELECT
    avg(n_click) AS m_n_click, stddev_pop(n_click) AS s_n_click,
    avg(n_collect) AS m_n_collect, stddev_pop(n_collect) AS s_n_collect,
    avg(n_cart) AS m_n_cart, stddev_pop(n_cart) AS s_n_cart,
    avg(n_buy) AS m_n_buy, stddev_pop(n_buy) AS s_n_buy,
    avg(last_click) AS m_last_click, stddev_pop(last_click) AS s_last_click,
    avg(last_collect) AS m_last_collect, stddev_pop(last_collect) AS s_last_collect,
    avg(last_cart) AS m_last_cart, stddev_pop(last_cart) AS s_last_cart,
    avg(last_buy) AS m_last_buy, stddev_pop(last_buy) AS s_last_buy
FROM pc)
SELECT pc.user_id, pc.item_id,
    CASE WHEN s.s_n_click = 0 THEN 0.0 ELSE (pc.n_click - s.m_n_click) / s.s_n_click END AS n_click,
    CASE WHEN s.s_n_collect = 0 THEN 0.0 ELSE (pc.n_collect - s.m_n_collect) / s.s_n_collect END AS n_collect,
    CASE WHEN s.s_n_cart = 0 THEN 0.0 ELSE (pc.n_cart - s.m_n_cart) / s.s_n_cart END AS n_cart,
    CASE WHEN s.s_n_buy = 0 THEN 0.0 ELSE (pc.n_buy - s.m_n_buy) / s.s_n_buy END AS n_buy,
    CASE WHEN s.s_last_click = 0 THEN 0.0 ELSE (pc.last_click - s.m_last_click) / s.s_last_click END AS last_click,
    CASE WHEN s.s_last_collect = 0 THEN 0.0 ELSE (pc.last_collect - s.m_last_collect) / s.s_last_collect END AS last_collect,
    CASE WHEN s.s_last_cart = 0 THEN 0.0 ELSE (pc.last_cart - s.m_last_cart) / s.s_last_cart END AS last_cart,
    CASE WHEN s.s_last_buy = 0 THEN 0.0 ELSE (pc.last_buy - s.m_last_buy) / s.s_last_buy END AS last_buy
FROM pc, s
