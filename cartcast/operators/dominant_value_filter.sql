-- Share of each pair column at 2014-12-17 00 held by its commonest value; kept below 0.95.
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
u AS (UNPIVOT pc ON n_click, n_collect, n_cart, n_buy, last_click, last_collect, last_cart, last_buy INTO NAME feature VALUE value),
c AS (SELECT feature, value, count(*) AS n FROM u WHERE value IS NOT NULL GROUP BY feature, value),
s AS (SELECT feature, CAST(max(n) AS DOUBLE) / sum(n) AS top_share FROM c GROUP BY feature)
SELECT feature, top_share, top_share < 0.95 AS kept FROM s
