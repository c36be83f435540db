-- Per category: distinct items with a located catalog row and the number of unlocated rows.
SELECT item_category,
    count(DISTINCT item_id) FILTER (WHERE item_geohash IS NOT NULL) AS located_items,
    count(*) FILTER (WHERE item_geohash IS NULL) AS unlocated_rows
FROM catalog_rows GROUP BY item_category
