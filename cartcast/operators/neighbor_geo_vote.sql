-- For never-located users: the commonest prefix per length over all located rows of users sharing a catalog item.
WITH located_users AS (SELECT DISTINCT user_id FROM shop_actions WHERE user_geohash IS NOT NULL),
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
)
SELECT * FROM neighbour
