-- Per located user and prefix length: the top prefix's share of distinct (prefix, hour) observations.
WITH l AS (
    SELECT user_id, user_geohash AS g,
        datediff('hour', strptime(time, '%Y-%m-%d %H'), TIMESTAMP '2014-12-18 00:00:00') AS t
    FROM shop_actions WHERE user_geohash IS NOT NULL
),
k AS (SELECT DISTINCT user_id, lvl, substr(g, 1, lvl) AS geo, t FROM l, range(1, 8) AS r(lvl)),
c AS (SELECT user_id, lvl, geo, count(*) AS n FROM k GROUP BY user_id, lvl, geo),
s AS (SELECT user_id, lvl, CAST(max(n) AS DOUBLE) / sum(n) AS share FROM c GROUP BY user_id, lvl)
SELECT user_id,
    max(share) FILTER (WHERE lvl = 1) AS share_1, max(share) FILTER (WHERE lvl = 2) AS share_2,
    max(share) FILTER (WHERE lvl = 3) AS share_3, max(share) FILTER (WHERE lvl = 4) AS share_4,
    max(share) FILTER (WHERE lvl = 5) AS share_5, max(share) FILTER (WHERE lvl = 6) AS share_6,
    max(share) FILTER (WHERE lvl = 7) AS share_7
FROM s GROUP BY user_id
