-- Per located catalog item: rows per three-character prefix, ranked by count then prefix.
WITH c AS (
    SELECT item_id, substr(item_geohash, 1, 3) AS geo_3, count(*) AS n_rows
    FROM catalog_rows WHERE item_geohash IS NOT NULL GROUP BY item_id, substr(item_geohash, 1, 3)
)
SELECT item_id, geo_3, n_rows,
    CAST(row_number() OVER (PARTITION BY item_id ORDER BY n_rows DESC, geo_3) AS INTEGER) AS rank
FROM c
