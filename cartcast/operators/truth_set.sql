-- Distinct pairs bought on catalog items in the 24 hours after the cutoff.
SELECT DISTINCT user_id, item_id FROM shop_actions
WHERE behavior_type = 4 AND time >= '2014-12-18 00' AND time < '2014-12-19 00'
  AND item_id IN (SELECT item_id FROM catalog_rows)
