WITH revisions AS (
    SELECT metric, region_id, date,
           first(amount ORDER BY published_at, update_id) AS opening,
           last(amount ORDER BY published_at, update_id) AS closing
    FROM ($valid_updates)
    WHERE amount > 0
    GROUP BY ALL
)
SELECT metric, date, count(*) AS region_count, count(*) FILTER (opening <> closing) AS revised_regions,
       avg(closing / opening - 1) AS mean_revision, avg(abs(closing / opening - 1)) AS mean_abs_revision,
       max(abs(closing / opening - 1)) AS max_abs_revision
FROM revisions
GROUP BY ALL
