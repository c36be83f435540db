-- Located rows with prefixes of length 1 to 7, hours to 2014-12-18 00, hour and weekday.
SELECT seq, user_id, item_id, behavior_type, user_geohash, item_category,
    substr(user_geohash, 1, 1) AS geo_1, substr(user_geohash, 1, 2) AS geo_2, substr(user_geohash, 1, 3) AS geo_3,
    substr(user_geohash, 1, 4) AS geo_4, substr(user_geohash, 1, 5) AS geo_5, substr(user_geohash, 1, 6) AS geo_6,
    substr(user_geohash, 1, 7) AS geo_7,
    datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS time_diff,
    CAST(hour(strptime(time, '%Y-%m-%d %H')) AS INTEGER) AS hour,
    CAST(dayofweek(strptime(time, '%Y-%m-%d %H')) AS INTEGER) AS week_day
FROM shop_actions WHERE user_geohash IS NOT NULL
