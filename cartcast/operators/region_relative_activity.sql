-- Active-day features per user squashed against the mean of each two-character region with at least
-- 100 users on the completed log (ages from 2014-12-18 00); users in no such region under 'all'.
WITH s AS (SELECT seq, user_id, user_geohash, strptime(time, '%Y-%m-%d %H') AS ts FROM shop_actions),
loc AS (SELECT * FROM s WHERE user_geohash IS NOT NULL),
unl AS (SELECT * FROM s WHERE user_geohash IS NULL AND user_id IN (SELECT user_id FROM loc)),
cand AS (
    SELECT u.seq, u.user_id, l.seq AS source_seq, l.user_geohash AS g,
        abs(epoch(l.ts) - epoch(u.ts)) AS d, l.ts AS lts
    FROM unl u JOIN loc l ON u.user_id = l.user_id
),
nearest AS (
    SELECT seq, user_id, source_seq, substr(g, 1, 1) AS geo_1, substr(g, 1, 2) AS geo_2, substr(g, 1, 3) AS geo_3, substr(g, 1, 4) AS geo_4
    FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY d, lts, source_seq) AS rn FROM cand) WHERE rn = 1
),
located_users AS (SELECT DISTINCT user_id FROM shop_actions WHERE user_geohash IS NOT NULL),
targets AS (SELECT DISTINCT user_id FROM shop_actions WHERE user_id NOT IN (SELECT user_id FROM located_users)),
edges AS (SELECT DISTINCT user_id, item_id FROM shop_actions WHERE item_id IN (SELECT item_id FROM catalog_rows)),
nb AS (
    SELECT DISTINCT t.user_id, e2.user_id AS v
    FROM targets t JOIN edges e1 ON e1.user_id = t.user_id JOIN edges e2 ON e2.item_id = e1.item_id AND e2.user_id <> t.user_id
),
w AS (
    SELECT user_id AS v, lvl, substr(user_geohash, 1, lvl) AS geo, count(*) AS n
    FROM shop_actions, range(1, 5) AS r(lvl) WHERE user_geohash IS NOT NULL GROUP BY user_id, lvl, substr(user_geohash, 1, lvl)
),
sv AS (SELECT nb.user_id, lvl, geo, sum(n) AS n FROM nb JOIN w ON nb.v = w.v GROUP BY nb.user_id, lvl, geo),
rv AS (SELECT *, row_number() OVER (PARTITION BY user_id, lvl ORDER BY n DESC, geo) AS rn FROM sv),
neighbour AS (
    SELECT t.user_id,
        max(geo) FILTER (WHERE lvl = 1 AND rn = 1) AS geo_1, max(geo) FILTER (WHERE lvl = 2 AND rn = 1) AS geo_2,
        max(geo) FILTER (WHERE lvl = 3 AND rn = 1) AS geo_3, max(geo) FILTER (WHERE lvl = 4 AND rn = 1) AS geo_4
    FROM targets t LEFT JOIN rv ON t.user_id = rv.user_id GROUP BY t.user_id
),
comp AS (
SELECT s.seq, s.user_id, s.item_id, s.item_category, s.behavior_type,
    CASE WHEN s.user_geohash IS NOT NULL THEN substr(s.user_geohash, 1, 1) WHEN n.seq IS NOT NULL THEN n.geo_1 WHEN v.geo_1 IS NOT NULL THEN v.geo_1 END AS geo_1,
    CASE WHEN s.user_geohash IS NOT NULL THEN substr(s.user_geohash, 1, 2) WHEN n.seq IS NOT NULL THEN n.geo_2 WHEN v.geo_1 IS NOT NULL THEN v.geo_2 END AS geo_2,
    CASE WHEN s.user_geohash IS NOT NULL THEN substr(s.user_geohash, 1, 3) WHEN n.seq IS NOT NULL THEN n.geo_3 WHEN v.geo_1 IS NOT NULL THEN v.geo_3 END AS geo_3,
    CASE WHEN s.user_geohash IS NOT NULL THEN substr(s.user_geohash, 1, 4) WHEN n.seq IS NOT NULL THEN n.geo_4 WHEN v.geo_1 IS NOT NULL THEN v.geo_4 END AS geo_4,
    CASE WHEN s.user_geohash IS NOT NULL THEN 'own' WHEN n.seq IS NOT NULL THEN 'nearest' WHEN v.geo_1 IS NOT NULL THEN 'neighbour' END AS geo_source,
    datediff('hour', strptime(s.time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS time_diff,
    CAST(hour(strptime(s.time, '%Y-%m-%d %H')) AS INTEGER) AS hour,
    CAST(dayofweek(strptime(s.time, '%Y-%m-%d %H')) AS INTEGER) AS week_day
FROM shop_actions s
LEFT JOIN nearest n ON s.seq = n.seq
LEFT JOIN neighbour v ON s.user_id = v.user_id
),
rows AS (SELECT user_id, behavior_type, geo_2 AS region, time_diff AS a FROM comp WHERE time_diff > 0),
q AS (SELECT region FROM rows WHERE region IS NOT NULL GROUP BY region HAVING count(DISTINCT user_id) >= 100),
keyed AS (
    SELECT region AS k, user_id, behavior_type, a FROM rows WHERE region IN (SELECT region FROM q)
    UNION ALL SELECT 'all', user_id, behavior_type, a FROM rows
),
win AS (SELECT * FROM (VALUES (31), (10), (7), (3), (2), (1)) t(d)),
u AS (
    SELECT keyed.k, keyed.user_id, win.d,
        count(DISTINCT a // 24) AS dd,
        count(DISTINCT a // 24) FILTER (WHERE behavior_type = 4) AS d4
    FROM keyed JOIN win ON keyed.a <= 24 * win.d
    GROUP BY keyed.k, keyed.user_id, win.d
),
r AS (
    SELECT u0.k, u0.user_id, win.d, coalesce(dd, 0) AS dd, coalesce(d4, 0) AS d4
    FROM (SELECT DISTINCT k, user_id FROM keyed) u0 CROSS JOIN win
    LEFT JOIN u ON u.k = u0.k AND u.user_id = u0.user_id AND u.d = win.d
),
f AS (
    SELECT k, user_id,
        max(dd / 31.0) FILTER (WHERE d = 31) AS active_days_31d,
        max(d4 / 31.0) FILTER (WHERE d = 31) AS buy_days_31d,
        max(coalesce(d4 / nullif(dd, 0), 0.0)) FILTER (WHERE d = 31) AS buy_day_share_31d,
        max(dd / 10.0) FILTER (WHERE d = 10) AS active_days_10d,
        max(d4 / 10.0) FILTER (WHERE d = 10) AS buy_days_10d,
        max(coalesce(d4 / nullif(dd, 0), 0.0)) FILTER (WHERE d = 10) AS buy_day_share_10d,
        max(dd / 7.0) FILTER (WHERE d = 7) AS active_days_7d,
        max(d4 / 7.0) FILTER (WHERE d = 7) AS buy_days_7d,
        max(coalesce(d4 / nullif(dd, 0), 0.0)) FILTER (WHERE d = 7) AS buy_day_share_7d,
        max(dd / 3.0) FILTER (WHERE d = 3) AS active_days_3d,
        max(d4 / 3.0) FILTER (WHERE d = 3) AS buy_days_3d,
        max(coalesce(d4 / nullif(dd, 0), 0.0)) FILTER (WHERE d = 3) AS buy_day_share_3d,
        max(dd / 2.0) FILTER (WHERE d = 2) AS active_days_2d,
        max(d4 / 2.0) FILTER (WHERE d = 2) AS buy_days_2d,
        max(coalesce(d4 / nullif(dd, 0), 0.0)) FILTER (WHERE d = 2) AS buy_day_share_2d,
        max(dd / 1.0) FILTER (WHERE d = 1) AS active_days_1d,
        max(d4 / 1.0) FILTER (WHERE d = 1) AS buy_days_1d,
        max(coalesce(d4 / nullif(dd, 0), 0.0)) FILTER (WHERE d = 1) AS buy_day_share_1d
    FROM r GROUP BY k, user_id
),
m AS (SELECT k, count(*) AS n_users, avg(active_days_31d) AS m_active_days_31d, avg(buy_days_31d) AS m_buy_days_31d, avg(buy_day_share_31d) AS m_buy_day_share_31d, avg(active_days_10d) AS m_active_days_10d, avg(buy_days_10d) AS m_buy_days_10d, avg(buy_day_share_10d) AS m_buy_day_share_10d, avg(active_days_7d) AS m_active_days_7d, avg(buy_days_7d) AS m_buy_days_7d, avg(buy_day_share_7d) AS m_buy_day_share_7d, avg(active_days_3d) AS m_active_days_3d, avg(buy_days_3d) AS m_buy_days_3d, avg(buy_day_share_3d) AS m_buy_day_share_3d, avg(active_days_2d) AS m_active_days_2d, avg(buy_days_2d) AS m_buy_days_2d, avg(buy_day_share_2d) AS m_buy_day_share_2d, avg(active_days_1d) AS m_active_days_1d, avg(buy_days_1d) AS m_buy_days_1d, avg(buy_day_share_1d) AS m_buy_day_share_1d FROM f GROUP BY k)
SELECT f.k AS region, f.user_id, 1.0 / (1.0 + exp(m.m_active_days_31d - f.active_days_31d)) AS active_days_31d, 1.0 / (1.0 + exp(m.m_buy_days_31d - f.buy_days_31d)) AS buy_days_31d, 1.0 / (1.0 + exp(m.m_buy_day_share_31d - f.buy_day_share_31d)) AS buy_day_share_31d, 1.0 / (1.0 + exp(m.m_active_days_10d - f.active_days_10d)) AS active_days_10d, 1.0 / (1.0 + exp(m.m_buy_days_10d - f.buy_days_10d)) AS buy_days_10d, 1.0 / (1.0 + exp(m.m_buy_day_share_10d - f.buy_day_share_10d)) AS buy_day_share_10d, 1.0 / (1.0 + exp(m.m_active_days_7d - f.active_days_7d)) AS active_days_7d, 1.0 / (1.0 + exp(m.m_buy_days_7d - f.buy_days_7d)) AS buy_days_7d, 1.0 / (1.0 + exp(m.m_buy_day_share_7d - f.buy_day_share_7d)) AS buy_day_share_7d, 1.0 / (1.0 + exp(m.m_active_days_3d - f.active_days_3d)) AS active_days_3d, 1.0 / (1.0 + exp(m.m_buy_days_3d - f.buy_days_3d)) AS buy_days_3d, 1.0 / (1.0 + exp(m.m_buy_day_share_3d - f.buy_day_share_3d)) AS buy_day_share_3d, 1.0 / (1.0 + exp(m.m_active_days_2d - f.active_days_2d)) AS active_days_2d, 1.0 / (1.0 + exp(m.m_buy_days_2d - f.buy_days_2d)) AS buy_days_2d, 1.0 / (1.0 + exp(m.m_buy_day_share_2d - f.buy_day_share_2d)) AS buy_day_share_2d, 1.0 / (1.0 + exp(m.m_active_days_1d - f.active_days_1d)) AS active_days_1d, 1.0 / (1.0 + exp(m.m_buy_days_1d - f.buy_days_1d)) AS buy_days_1d, 1.0 / (1.0 + exp(m.m_buy_day_share_1d - f.buy_day_share_1d)) AS buy_day_share_1d
FROM f JOIN m ON f.k = m.k
WHERE f.k <> 'all' OR f.user_id NOT IN (SELECT user_id FROM f WHERE k <> 'all')
