-- Every log row with year, month, day, hour and weekday (Sunday = 0).
SELECT seq, user_id, item_id, behavior_type, user_geohash, item_category,
    CAST(year(strptime(time, '%Y-%m-%d %H')) AS INTEGER) AS year,
    CAST(month(strptime(time, '%Y-%m-%d %H')) AS INTEGER) AS month,
    CAST(day(strptime(time, '%Y-%m-%d %H')) AS INTEGER) AS day,
    CAST(hour(strptime(time, '%Y-%m-%d %H')) AS INTEGER) AS hour,
    CAST(dayofweek(strptime(time, '%Y-%m-%d %H')) AS INTEGER) AS week_day
FROM shop_actions
