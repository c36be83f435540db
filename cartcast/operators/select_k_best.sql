-- Univariate regression F-score of each pair column against the 2014-12-17 label; the top 4 selected.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-17 00:00:00') AS a
    FROM shop_actions
    WHERE time < '2014-12-17 00' AND item_id IN (SELECT item_id FROM catalog_rows)
),
pc AS (
    SELECT user_id, item_id,
        count(*) FILTER (WHERE behavior_type = 1) AS n_click,
        count(*) FILTER (WHERE behavior_type = 2) AS n_collect,
        count(*) FILTER (WHERE behavior_type = 3) AS n_cart,
        count(*) FILTER (WHERE behavior_type = 4) AS n_buy,
        coalesce(min(a) FILTER (WHERE behavior_type = 1), 720) AS last_click,
        coalesce(min(a) FILTER (WHERE behavior_type = 2), 720) AS last_collect,
        coalesce(min(a) FILTER (WHERE behavior_type = 3), 720) AS last_cart,
        coalesce(min(a) FILTER (WHERE behavior_type = 4), 720) AS last_buy
    FROM h GROUP BY user_id, item_id
),
bought AS (SELECT DISTINCT user_id, item_id FROM shop_actions WHERE behavior_type = 4 AND time >= '2014-12-17 00' AND time < '2014-12-18 00'),
t AS (SELECT pc.*, CAST(CASE WHEN b.user_id IS NULL THEN 0 ELSE 1 END AS DOUBLE) AS label FROM pc LEFT JOIN bought b ON pc.user_id = b.user_id AND pc.item_id = b.item_id),
r AS (
    SELECT 'n_click' AS feature, 1 AS position, corr(n_click, label) AS r, count(*) AS n FROM t
    UNION ALL
    SELECT 'n_collect' AS feature, 2 AS position, corr(n_collect, label) AS r, count(*) AS n FROM t
    UNION ALL
    SELECT 'n_cart' AS feature, 3 AS position, corr(n_cart, label) AS r, count(*) AS n FROM t
    UNION ALL
    SELECT 'n_buy' AS feature, 4 AS position, corr(n_buy, label) AS r, count(*) AS n FROM t
    UNION ALL
    SELECT 'last_click' AS feature, 5 AS position, corr(last_click, label) AS r, count(*) AS n FROM t
    UNION ALL
    SELECT 'last_collect' AS feature, 6 AS position, corr(last_collect, label) AS r, count(*) AS n FROM t
    UNION ALL
    SELECT 'last_cart' AS feature, 7 AS position, corr(last_cart, label) AS r, count(*) AS n FROM t
    UNION ALL
    SELECT 'last_buy' AS feature, 8 AS position, corr(last_buy, label) AS r, count(*) AS n FROM t
),
f AS (SELECT feature, CAST(position AS INTEGER) AS position, CASE WHEN r IS NULL OR isnan(r) THEN NULL ELSE r * r / (1 - r * r) * (n - 2) END AS f_score FROM r)
SELECT feature, position, f_score, (row_number() OVER (ORDER BY f_score DESC NULLS LAST, position) <= 4) AND f_score IS NOT NULL AS selected FROM f
