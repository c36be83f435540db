-- Distribution of the fixed score over all candidates and over candidates bought next day.
WITH h AS (
    SELECT *, datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS a
    FROM shop_actions
    WHERE strptime(time, '%Y-%m-%d %H') < TIMESTAMP '2014-12-18 00:00:00'
),
hc AS (SELECT * FROM h WHERE item_id IN (SELECT item_id FROM catalog_rows)),
s AS (
    SELECT user_id, item_id,
        CAST(count(*) FILTER (WHERE behavior_type = 1) + 10 * count(*) FILTER (WHERE behavior_type = 2)
            + 10 * count(*) FILTER (WHERE behavior_type = 3) AS DOUBLE) AS score
    FROM hc GROUP BY user_id, item_id
    HAVING min(a) FILTER (WHERE behavior_type = 1) < 72
),
truth AS (
    SELECT DISTINCT user_id, item_id FROM shop_actions
    WHERE behavior_type = 4 AND time >= '2014-12-18 00' AND time < '2014-12-19 00'
      AND item_id IN (SELECT item_id FROM catalog_rows)
),
stats AS (
    SELECT 'all' AS grp, count(*) AS count, avg(score) AS mean, stddev_samp(score) AS std, min(score) AS min,
        quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3,
        max(score) AS max
    FROM s
    UNION ALL
    SELECT 'bought', count(*), avg(score), stddev_samp(score), min(score),
        quantile_cont(score, 0.25), quantile_cont(score, 0.5), quantile_cont(score, 0.75), max(score)
    FROM s JOIN truth USING (user_id, item_id)
)
SELECT grp AS "group", count, mean, std, min, q1, median, q3, max FROM stats
