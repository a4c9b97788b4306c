WITH keys AS (
    SELECT released_on, region_id IS NULL OR date IS NULL AS keyless, count(*) AS copies,
           count(*) FILTER (length(region_name) > 255 OR length(region_type) > 50 OR length(state_name) > 2) AS overlong
    FROM release_archive
    WHERE metric IN ('home', 'rent')
    GROUP BY released_on, metric, region_id, date
), counts AS (
    SELECT released_on,
           coalesce(sum(copies) FILTER (keyless), 0)::BIGINT AS null_keys,
           count(*) FILTER (copies > 1 AND NOT keyless) AS repeated_keys,
           coalesce(sum(overlong), 0)::BIGINT AS overlong_rows,
           suite_passed
    FROM ($release_suites) LEFT JOIN keys USING (released_on)
    GROUP BY released_on, suite_passed
), decided AS (
    SELECT *, suite_passed AND null_keys + repeated_keys + overlong_rows = 0 AS published FROM counts
)
SELECT *, max(released_on) FILTER (published) OVER (ORDER BY released_on) AS live_release FROM decided
