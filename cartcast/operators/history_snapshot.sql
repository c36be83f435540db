-- Log rows before the cutoff plus 24 hours, split into aged history and label rows.
SELECT seq, user_id, item_id, behavior_type, user_geohash, item_category,
    strptime(time, '%Y-%m-%d %H') AS ts,
    CASE WHEN strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00' THEN 'history' ELSE 'label' END AS split,
    CASE WHEN strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
        THEN datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') END AS age_h
FROM shop_actions
WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-19 00:00:00'
