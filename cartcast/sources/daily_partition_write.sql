-- Log rows on catalog items with the calendar day of their hour.
SELECT seq, user_id, item_id, behavior_type, user_geohash, item_category, time,
    CAST(strptime(time, '%Y-%m-%d %H') AS DATE) AS event_date
FROM shop_actions WHERE item_id IN (SELECT item_id FROM catalog_rows)
