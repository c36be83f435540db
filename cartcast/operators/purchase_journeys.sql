-- Per purchase (user, item, hour with a buy): the events since the pair's previous purchase,
-- and the other items of the category that the user touched meanwhile.
WITH e AS (
    SELECT user_id, item_id, item_category, behavior_type, strptime(time, '%Y-%m-%d %H') AS ts FROM shop_actions
),
p AS (
    SELECT user_id, item_id, item_category, ts AS bought_at, count(*) AS units,
        lag(ts) OVER (PARTITION BY user_id, item_id ORDER BY ts) AS previous
    FROM e WHERE behavior_type = 4 GROUP BY user_id, item_id, item_category, ts
),
j AS (
    SELECT p.user_id, p.item_id, p.item_category, p.bought_at, min(e.ts) AS started_at, any_value(p.units) AS units,
        count(*) FILTER (WHERE behavior_type = 1) AS n_click,
        count(*) FILTER (WHERE behavior_type = 2) AS n_collect,
        count(*) FILTER (WHERE behavior_type = 3) AS n_cart
    FROM p JOIN e ON e.user_id = p.user_id AND e.item_id = p.item_id
        AND e.ts <= p.bought_at AND (p.previous IS NULL OR e.ts > p.previous)
    GROUP BY p.user_id, p.item_id, p.item_category, p.bought_at
),
r AS (
    SELECT j.user_id, j.item_id, j.bought_at, count(DISTINCT e.item_id) AS rivals
    FROM j JOIN e ON e.user_id = j.user_id AND e.item_category = j.item_category
        AND e.item_id <> j.item_id AND e.ts BETWEEN j.started_at AND j.bought_at
    GROUP BY j.user_id, j.item_id, j.bought_at
)
SELECT j.user_id, j.item_id, j.bought_at, j.started_at, j.units, j.n_click, j.n_collect, j.n_cart,
    coalesce(r.rivals, 0) AS rivals
FROM j LEFT JOIN r USING (user_id, item_id, bought_at)
