-- Per located user: the commonest prefix of length 1, 2 and 3 over located rows, ties to the smallest.
WITH l AS (SELECT user_id, user_geohash AS g FROM shop_actions WHERE user_geohash IS NOT NULL),
k AS (
    SELECT user_id, 1 AS lvl, substr(g, 1, 1) AS geo FROM l
    UNION ALL SELECT user_id, 2, substr(g, 1, 2) FROM l
    UNION ALL SELECT user_id, 3, substr(g, 1, 3) FROM l
),
c AS (SELECT user_id, lvl, geo, count(*) AS n FROM k GROUP BY user_id, lvl, geo),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, lvl ORDER BY n DESC, geo) AS rn FROM c)
SELECT user_id,
    max(geo) FILTER (WHERE lvl = 1 AND rn = 1) AS geo_1,
    max(geo) FILTER (WHERE lvl = 2 AND rn = 1) AS geo_2,
    max(geo) FILTER (WHERE lvl = 3 AND rn = 1) AS geo_3
FROM r GROUP BY user_id
