-- Per midnight and (user, catalog item): counts and recencies of the events that had landed
-- by then, and whether the pair is bought within the next 24 hours.
WITH t AS (
    SELECT unnest(generate_series(TIMESTAMP '2014-11-19 00:00:00', TIMESTAMP '2014-12-18 00:00:00', INTERVAL 1 DAY)) AS cutoff
),
e AS (
    SELECT user_id, item_id, behavior_type AS b, strptime(time, '%Y-%m-%d %H') AS ts, loaded_at
    FROM shop_actions WHERE item_id IN (SELECT item_id FROM catalog_rows)
),
f AS (
    SELECT cutoff, user_id, item_id,
        count(*) FILTER (WHERE b = 1) AS n_click, count(*) FILTER (WHERE b = 2) AS n_collect,
        count(*) FILTER (WHERE b = 3) AS n_cart, count(*) FILTER (WHERE b = 4) AS n_buy,
        coalesce(datediff('hour', max(ts) FILTER (WHERE b = 1), cutoff), 720) AS last_click,
        coalesce(datediff('hour', max(ts) FILTER (WHERE b = 2), cutoff), 720) AS last_collect,
        coalesce(datediff('hour', max(ts) FILTER (WHERE b = 3), cutoff), 720) AS last_cart,
        coalesce(datediff('hour', max(ts) FILTER (WHERE b = 4), cutoff), 720) AS last_buy
    FROM t JOIN e ON e.ts < t.cutoff AND e.loaded_at < t.cutoff
    GROUP BY cutoff, user_id, item_id
),
bought AS (SELECT DISTINCT user_id, item_id, date_trunc('day', ts)::TIMESTAMP AS cutoff, 1 AS label FROM e WHERE b = 4)
SELECT f.*, coalesce(label, 0)::INTEGER AS label
FROM f LEFT JOIN bought USING (user_id, item_id, cutoff)
