-- Per (user, catalog item): distinct day buckets with an event.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
),
hc AS (SELECT * FROM h WHERE item_id IN (SELECT item_id FROM catalog_rows))
SELECT user_id, item_id, count(DISTINCT a // 24) AS active_days FROM hc GROUP BY user_id, item_id
