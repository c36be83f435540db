-- Distinct catalog items and categories with located rows, unlocated rows, and both.
WITH i AS (
    SELECT item_id, bool_or(item_geohash IS NOT NULL) AS l, bool_or(item_geohash IS NULL) AS u
    FROM catalog_rows GROUP BY item_id
),
c AS (
    SELECT item_category, bool_or(item_geohash IS NOT NULL) AS l, bool_or(item_geohash IS NULL) AS u
    FROM catalog_rows GROUP BY item_category
)
SELECT
    (SELECT count(*) FILTER (WHERE l) FROM i) AS located_items,
    (SELECT count(*) FILTER (WHERE u) FROM i) AS unlocated_items,
    (SELECT count(*) FILTER (WHERE l AND u) FROM i) AS both_items,
    (SELECT count(*) FILTER (WHERE l) FROM c) AS located_categories,
    (SELECT count(*) FILTER (WHERE u) FROM c) AS unlocated_categories,
    (SELECT count(*) FILTER (WHERE l AND u) FROM c) AS both_categories
