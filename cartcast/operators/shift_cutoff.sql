-- History rebased 24 hours earlier: rows older than 24 hours, age minus 24.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
)
SELECT seq, user_id, item_id, behavior_type, user_geohash, item_category, a - 24 AS age_h FROM h WHERE a > 24
