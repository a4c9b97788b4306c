WITH monthly AS ($monthly_metrics),
judged AS (
    SELECT a.metric, a.region_id, a.date, a.value, a.cents, median(b.cents::DOUBLE) AS middle
    FROM monthly a
    JOIN monthly b ON a.metric = b.metric AND a.region_id = b.region_id AND b.m BETWEEN a.m - 3 AND a.m + 3
    WHERE a.m <> b.m
    GROUP BY ALL
    HAVING count(*) >= 4
)
SELECT metric, region_id, date, value AS amount, middle / 100 AS neighbour_median, cents / middle AS spike_ratio
FROM judged
WHERE 2 * cents > 3 * middle OR 2 * cents < middle
