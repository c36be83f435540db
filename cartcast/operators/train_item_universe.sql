-- History rows on catalog items or on items bought in the 24 hours after the cutoff.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
)
SELECT seq, user_id, item_id, behavior_type, user_geohash, item_category, a AS age_h
FROM h
WHERE item_id IN (SELECT item_id FROM catalog_rows)
   OR item_id IN (SELECT item_id FROM shop_actions WHERE behavior_type = 4
                  AND time >= '2014-12-18 00' AND time < '2014-12-19 00')
