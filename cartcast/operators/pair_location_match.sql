-- Per (user, catalog item) with history: the longest location prefix that a code of the user
-- shares with one of the item, and the user's located events sharing one of that length.
WITH h AS (SELECT * FROM shop_actions WHERE time < '2014-12-18 00'),
pairs AS (SELECT DISTINCT user_id, item_id FROM h WHERE item_id IN (SELECT item_id FROM catalog_rows)),
u AS (SELECT user_id, left(user_geohash, 7) AS code, count(*) AS n FROM h WHERE user_geohash IS NOT NULL GROUP BY ALL),
i AS (SELECT DISTINCT item_id, left(item_geohash, 7) AS code FROM catalog_rows WHERE item_geohash IS NOT NULL),
lengths AS (SELECT unnest(range(0, 8)) AS k),
shared AS (
    SELECT user_id, item_id, u.code, n, max(k) AS k
    FROM pairs JOIN u USING (user_id) JOIN i USING (item_id)
    JOIN lengths ON k <= least(length(u.code), length(i.code)) AND left(u.code, k) = left(i.code, k)
    GROUP BY user_id, item_id, u.code, n
),
best AS (SELECT *, max(k) OVER (PARTITION BY user_id, item_id) AS top FROM shared)
SELECT user_id, item_id, any_value(top)::INTEGER AS match_length, sum(n)::BIGINT AS near_rows
FROM pairs LEFT JOIN (SELECT * FROM best WHERE k = top) USING (user_id, item_id)
GROUP BY user_id, item_id
