-- Each archived release, and whether the standard suite passes on its layers.
SELECT released_on,
       count(*) FILTER (metric IN ('home', 'rent') AND amount < 0) = 0 AND count(DISTINCT metric) FILTER (
           metric IN ('home', 'rent') AND state_name IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL
       ) = 2 AS suite_passed
FROM release_archive
GROUP BY released_on
