-- Mean over items of the share of co-engaged user pairs split by the users' two-character homes.
WITH c AS (
    SELECT user_id, substr(user_geohash, 1, 2) AS geo, count(*) AS n
    FROM shop_actions WHERE user_geohash IS NOT NULL GROUP BY user_id, substr(user_geohash, 1, 2)
),
home AS (SELECT user_id, geo FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, geo) AS rn FROM c) WHERE rn = 1),
iu AS (
    SELECT DISTINCT s.item_id, s.user_id, h.geo FROM shop_actions s JOIN home h ON s.user_id = h.user_id
    WHERE s.behavior_type IN (2, 3, 4)
),
g AS (SELECT item_id, geo, CAST(count(*) AS DOUBLE) AS ug FROM iu GROUP BY item_id, geo),
i AS (SELECT item_id, sum(ug) AS u, sum(ug * (ug - 1) / 2) AS pg FROM g GROUP BY item_id)
SELECT avg((u * (u - 1) / 2 - pg) / (u * (u - 1) / 2 + 0.1)) AS locality_loss, count(*) AS n_items FROM i
