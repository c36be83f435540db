-- Catalog pairs whose latest click is less than 72 hours before the cutoff.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
),
hc AS (SELECT * FROM h WHERE item_id IN (SELECT item_id FROM catalog_rows))
SELECT user_id, item_id, min(a) AS last_click FROM hc WHERE behavior_type = 1
GROUP BY user_id, item_id HAVING min(a) < 72
