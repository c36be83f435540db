-- Per user and window a <= 24N: active and buying day buckets over N, and their share.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
),
w AS (SELECT * FROM (VALUES (31), (10), (7), (3), (2), (1)) t(d)),
u AS (
    SELECT h.user_id, w.d,
        count(DISTINCT a // 24) AS dd,
        count(DISTINCT a // 24) FILTER (WHERE behavior_type = 4) AS d4
    FROM h JOIN w ON h.a <= 24 * w.d
    GROUP BY h.user_id, w.d
),
r AS (
    SELECT u0.user_id, w.d, coalesce(dd, 0) AS dd, coalesce(d4, 0) AS d4
    FROM (SELECT DISTINCT user_id FROM h) u0 CROSS JOIN w
    LEFT JOIN u ON u.user_id = u0.user_id AND u.d = w.d
)
SELECT user_id,
    max(dd / 31.0) FILTER (WHERE d = 31) AS active_days_31d, max(d4 / 31.0) FILTER (WHERE d = 31) AS buy_days_31d,
    max(coalesce(d4 / nullif(dd, 0), 0.0)) FILTER (WHERE d = 31) AS buy_day_share_31d,
    max(dd / 10.0) FILTER (WHERE d = 10) AS active_days_10d, max(d4 / 10.0) FILTER (WHERE d = 10) AS buy_days_10d,
    max(coalesce(d4 / nullif(dd, 0), 0.0)) FILTER (WHERE d = 10) AS buy_day_share_10d,
    max(dd / 7.0) FILTER (WHERE d = 7) AS active_days_7d, max(d4 / 7.0) FILTER (WHERE d = 7) AS buy_days_7d,
    max(coalesce(d4 / nullif(dd, 0), 0.0)) FILTER (WHERE d = 7) AS buy_day_share_7d,
    max(dd / 3.0) FILTER (WHERE d = 3) AS active_days_3d, max(d4 / 3.0) FILTER (WHERE d = 3) AS buy_days_3d,
    max(coalesce(d4 / nullif(dd, 0), 0.0)) FILTER (WHERE d = 3) AS buy_day_share_3d,
    max(dd / 2.0) FILTER (WHERE d = 2) AS active_days_2d, max(d4 / 2.0) FILTER (WHERE d = 2) AS buy_days_2d,
    max(coalesce(d4 / nullif(dd, 0), 0.0)) FILTER (WHERE d = 2) AS buy_day_share_2d,
    max(dd / 1.0) FILTER (WHERE d = 1) AS active_days_1d, max(d4 / 1.0) FILTER (WHERE d = 1) AS buy_days_1d,
    max(coalesce(d4 / nullif(dd, 0), 0.0)) FILTER (WHERE d = 1) AS buy_day_share_1d
FROM r GROUP BY user_id
