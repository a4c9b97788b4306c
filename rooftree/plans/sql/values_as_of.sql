WITH offered AS (
    SELECT *, unnest(['2025-04-01', '2025-07-01', '2025-10-01', '2026-01-01']::DATE[]) AS cutoff
    FROM ($valid_updates)
), winners AS (
    SELECT * FROM offered
    WHERE received_at AT TIME ZONE 'UTC' < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY cutoff, metric, region_id, date ORDER BY published_at DESC, update_id DESC
    ) = 1
)
SELECT cutoff, metric, region_id, max(date) AS date, arg_max(amount, date) AS amount,
       arg_max(update_id, date) AS update_id, count(*)::INT AS known_dates
FROM winners
WHERE amount IS NOT NULL
GROUP BY ALL
