-- Top 1400 recently clicked catalog pairs by the fixed score, then minus repurchases.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
),
hc AS (SELECT * FROM h WHERE item_id IN (SELECT item_id FROM catalog_rows)),
p AS (
    SELECT user_id, item_id,
        count(*) FILTER (WHERE behavior_type = 1) + 10 * count(*) FILTER (WHERE behavior_type = 2)
            + 10 * count(*) FILTER (WHERE behavior_type = 3) AS score,
        count(*) FILTER (WHERE behavior_type = 4) AS n_buy
    FROM hc GROUP BY user_id, item_id
    HAVING min(a) FILTER (WHERE behavior_type = 1) < 72
),
ranked AS (SELECT *, row_number() OVER (ORDER BY score DESC, user_id, item_id) AS rank FROM p),
pred AS (
    SELECT user_id, item_id, score, CAST(rank AS INTEGER) AS rank FROM ranked
    WHERE rank <= 1400 AND n_buy = 0
      AND user_id NOT IN (SELECT user_id FROM h WHERE behavior_type = 4 AND a < 10)
)
SELECT * FROM pred
