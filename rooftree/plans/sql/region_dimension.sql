WITH monthly AS (
    SELECT region_id, last_day(date) AS month, region_name, region_type, state_name AS state
    FROM ($histories)
    WHERE region_id IS NOT NULL AND state_name IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY region_id, month
        ORDER BY metric, state_name DESC, region_name DESC NULLS LAST, region_type DESC NULLS LAST
    ) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY month)
            - row_number() OVER (PARTITION BY region_id, region_name, region_type, state ORDER BY month) AS island
    FROM monthly
), periods AS (
    SELECT region_id, region_name, region_type, state, min(month) AS valid_from, count(*)::INT AS month_count
    FROM islands GROUP BY region_id, region_name, region_type, state, island
)
SELECT region_id, (row_number() OVER in_turn)::INT AS version_no, region_name, region_type, state, valid_from,
       lead(valid_from) OVER in_turn AS valid_to, month_count
FROM periods
WINDOW in_turn AS (PARTITION BY region_id ORDER BY valid_from)
