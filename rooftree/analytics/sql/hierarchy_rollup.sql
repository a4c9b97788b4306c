WITH homes AS ($monthly_homes),
means AS (
    SELECT ancestor_id AS region_id, date, count(*) AS zip_count, avg(value) AS zip_mean
    FROM homes
    JOIN region_directory USING (region_id)
    JOIN ($region_ancestors) USING (region_id)
    WHERE region_type = 'zip'
    GROUP BY 1, 2
)
SELECT means.*, value AS published_value, value / zip_mean AS published_ratio
FROM means
LEFT JOIN homes USING (region_id, date)
