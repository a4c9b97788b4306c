WITH series AS (
    SELECT metric, region_id, min(date) AS first_month, max(date) AS last_month, max(m) AS m,
           list(value ORDER BY m DESC) AS newest_first
    FROM ($monthly_metrics)
    GROUP BY ALL
)
SELECT metric, region_id, first_month, last_month, len(newest_first)::INT AS month_count,
       (max(m) OVER (PARTITION BY metric) - m)::INT AS months_behind, newest_first[1] AS latest_value,
       coalesce(list_position([v = newest_first[1] FOR v IN newest_first], false) - 1, len(newest_first))::INT
           AS unchanged_count
FROM series
