WITH ranked AS (
    SELECT metric, region_id, date, region_type, growth, m,
           rank() OVER (PARTITION BY metric, m, region_type ORDER BY exact_order DESC) AS growth_rank,
           count(*) OVER (PARTITION BY metric, m, region_type) AS peer_count
    FROM ($yearly_growths)
    JOIN region_directory USING (region_id)
    WHERE region_type IS NOT NULL
)
SELECT a.* EXCLUDE (m), b.growth_rank AS rank_last_year
FROM ranked a
LEFT JOIN ranked b ON a.metric = b.metric AND a.region_id = b.region_id AND b.m = a.m - 12
