-- One round of two-character home inference for never-located users (threshold 1, no earlier answers).
WITH c AS (
    SELECT user_id, substr(user_geohash, 1, 2) AS geo, count(*) AS n
    FROM shop_actions WHERE user_geohash IS NOT NULL GROUP BY user_id, substr(user_geohash, 1, 2)
),
home AS (SELECT user_id, geo FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, geo) AS rn FROM c) WHERE rn = 1),
targets AS (SELECT DISTINCT user_id FROM shop_actions WHERE user_id NOT IN (SELECT user_id FROM home)),
titems AS (
    SELECT DISTINCT user_id, item_id FROM shop_actions
    WHERE user_id IN (SELECT user_id FROM targets) AND item_id IN (SELECT item_id FROM catalog_rows)
),
v1 AS (
    SELECT DISTINCT t.user_id, s.user_id AS v FROM titems t JOIN shop_actions s ON s.item_id = t.item_id
    WHERE s.behavior_type IN (2, 3, 4) AND s.user_geohash IS NOT NULL AND s.user_id <> t.user_id
),
t1 AS (SELECT v1.user_id, h.geo, count(*) AS votes FROM v1 JOIN home h ON h.user_id = v1.v GROUP BY v1.user_id, h.geo),
b1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, geo) AS rn FROM t1) WHERE rn = 1),
rest AS (SELECT * FROM titems WHERE user_id NOT IN (SELECT user_id FROM b1)),
t2 AS (
    SELECT r.user_id, substr(c.item_geohash, 1, 2) AS geo, count(*) AS votes
    FROM rest r JOIN catalog_rows c ON c.item_id = r.item_id WHERE c.item_geohash IS NOT NULL
    GROUP BY r.user_id, substr(c.item_geohash, 1, 2)
),
b2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, geo) AS rn FROM t2) WHERE rn = 1),
rest3 AS (SELECT * FROM rest WHERE user_id NOT IN (SELECT user_id FROM b2)),
v3 AS (
    SELECT DISTINCT r.user_id, s.user_id AS v FROM rest3 r JOIN shop_actions s ON s.item_id = r.item_id
    WHERE s.behavior_type IN (2, 3, 4) AND s.user_id <> r.user_id
),
t3 AS (SELECT v3.user_id, h.geo, count(*) AS votes FROM v3 JOIN home h ON h.user_id = v3.v GROUP BY v3.user_id, h.geo),
b3 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, geo) AS rn FROM t3) WHERE rn = 1)
SELECT user_id, geo AS geo_2, CAST(1 AS INTEGER) AS tier, votes FROM b1 WHERE votes > 1
UNION ALL SELECT user_id, geo, CAST(2 AS INTEGER), votes FROM b2
UNION ALL SELECT user_id, geo, CAST(3 AS INTEGER), votes FROM b3
