-- Every history user by day bucket 0..29 with events per behaviour, zero-filled.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
),
u AS (SELECT DISTINCT user_id FROM h),
b AS (SELECT CAST(k AS INTEGER) AS day_bucket FROM range(0, 30) t(k)),
c AS (
    SELECT user_id, CAST(a // 24 AS INTEGER) AS day_bucket,
        count(*) FILTER (WHERE behavior_type = 1) AS n_click, count(*) FILTER (WHERE behavior_type = 2) AS n_collect,
        count(*) FILTER (WHERE behavior_type = 3) AS n_cart, count(*) FILTER (WHERE behavior_type = 4) AS n_buy
    FROM h WHERE a < 720 GROUP BY user_id, a // 24
)
SELECT u.user_id, b.day_bucket,
    coalesce(n_click, 0) AS n_click, coalesce(n_collect, 0) AS n_collect,
    coalesce(n_cart, 0) AS n_cart, coalesce(n_buy, 0) AS n_buy
FROM u CROSS JOIN b LEFT JOIN c ON c.user_id = u.user_id AND c.day_bucket = b.day_bucket
