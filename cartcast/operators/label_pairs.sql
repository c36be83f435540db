-- Pairs with catalog history before 2014-12-17 00, labelled 1 when bought in the next 24 hours.
WITH pairs AS (
    SELECT DISTINCT user_id, item_id FROM shop_actions
    WHERE time < '2014-12-17 00' AND item_id IN (SELECT item_id FROM catalog_rows)
),
bought AS (
    SELECT DISTINCT user_id, item_id FROM shop_actions
    WHERE behavior_type = 4 AND time >= '2014-12-17 00' AND time < '2014-12-18 00'
)
SELECT p.user_id, p.item_id, CAST(CASE WHEN b.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
FROM pairs p LEFT JOIN bought b ON p.user_id = b.user_id AND p.item_id = b.item_id
