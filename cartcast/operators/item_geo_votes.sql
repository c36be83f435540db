-- For catalog items with an unlocated row and an event: voters' home three-character prefixes, ranked.
WITH l AS (SELECT user_id, substr(user_geohash, 1, 3) AS geo FROM shop_actions WHERE user_geohash IS NOT NULL),
c AS (SELECT user_id, geo, count(*) AS n FROM l GROUP BY user_id, geo),
home AS (SELECT user_id, geo AS geo_3 FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, geo) AS rn FROM c) WHERE rn = 1),
items AS (
    SELECT DISTINCT item_id FROM catalog_rows
    WHERE item_geohash IS NULL AND item_id IN (SELECT item_id FROM shop_actions)
),
voters AS (
    SELECT DISTINCT item_id, user_id FROM shop_actions
    WHERE behavior_type IN (2, 3, 4) AND item_id IN (SELECT item_id FROM items)
),
nv AS (SELECT item_id, count(*) AS n_voters FROM voters GROUP BY item_id),
v AS (SELECT voters.item_id, h.geo_3, count(*) AS votes FROM voters JOIN home h ON voters.user_id = h.user_id GROUP BY voters.item_id, h.geo_3),
rk AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY votes DESC, geo_3) AS rank FROM v)
SELECT i.item_id, coalesce(nv.n_voters, 0) AS n_voters, rk.geo_3, rk.votes, CAST(rk.rank AS INTEGER) AS rank
FROM items i LEFT JOIN nv ON i.item_id = nv.item_id LEFT JOIN rk ON i.item_id = rk.item_id
