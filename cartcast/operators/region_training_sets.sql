-- Per user region: positive pairs at 2014-12-17 00 and as many negatives as exist up to that count.
WITH l AS (SELECT user_id, user_geohash AS g FROM shop_actions WHERE user_geohash IS NOT NULL),
k AS (SELECT user_id, 1 AS lvl, substr(g, 1, 1) AS geo FROM l UNION ALL SELECT user_id, 2, substr(g, 1, 2) FROM l),
c AS (SELECT user_id, lvl, geo, count(*) AS n FROM k GROUP BY user_id, lvl, geo),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, lvl ORDER BY n DESC, geo) AS rn FROM c),
home AS (
    SELECT user_id, max(geo) FILTER (WHERE lvl = 1 AND rn = 1) AS geo_1, max(geo) FILTER (WHERE lvl = 2 AND rn = 1) AS geo_2
    FROM r GROUP BY user_id
),
keyed AS (SELECT user_id, CASE WHEN geo_1 = '9' THEN geo_2 ELSE geo_1 END AS key FROM home),
region AS (
    SELECT u.user_id, coalesce(rr.region, k.key, '4') AS region
    FROM (SELECT DISTINCT user_id FROM shop_actions) u
    LEFT JOIN keyed k ON u.user_id = k.user_id
    LEFT JOIN region_rules rr ON rr.prefix = k.key
),
pairs AS (
    SELECT DISTINCT user_id, item_id FROM shop_actions
    WHERE time < '2014-12-17 00' AND item_id IN (SELECT item_id FROM catalog_rows)
),
bought AS (
    SELECT DISTINCT user_id, item_id FROM shop_actions
    WHERE behavior_type = 4 AND time >= '2014-12-17 00' AND time < '2014-12-18 00'
),
lab AS (
    SELECT g.region, b.user_id IS NOT NULL AS pos
    FROM pairs p JOIN region g ON p.user_id = g.user_id
    LEFT JOIN bought b ON p.user_id = b.user_id AND p.item_id = b.item_id
),
n AS (SELECT region, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS q FROM lab GROUP BY region)
SELECT region, p AS positives, least(p, q) AS negatives FROM n
