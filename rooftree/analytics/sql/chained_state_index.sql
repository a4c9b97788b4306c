WITH links AS (
    SELECT state_name AS state, date, count(quotient) AS matched_regions,
           coalesce(geomean(quotient), 1) AS link_ratio
    FROM ($monthly_changes)
    JOIN region_directory USING (region_id)
    WHERE metric = 'home' AND region_type = 'zip' AND state_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY state ORDER BY date) AS index_value FROM links
