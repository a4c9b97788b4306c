WITH RECURSIVE monthly AS (
    SELECT released_on, metric, region_id, last_day(date) AS month, max(amount) AS amount
    FROM release_archive
    WHERE metric IN ('home', 'rent') AND state_name IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
), revisions AS (
    SELECT offered.released_on, live.released_on AS live_before, metric, count(*) AS shared,
           count(*) FILTER (10 * abs(offered.amount - live.amount) > abs(live.amount)) AS moved
    FROM monthly offered JOIN monthly live USING (metric, region_id, month)
    GROUP BY ALL
), rewritten AS (
    SELECT DISTINCT released_on, live_before AS against FROM revisions WHERE 20 * moved > shared
), turns AS (
    SELECT *, row_number() OVER (ORDER BY released_on) AS turn FROM ($release_suites)
), offers (turn, released_on, live_before, decision, live_release) AS (
    SELECT 0::BIGINT, NULL::DATE, NULL::DATE, NULL::VARCHAR, NULL::DATE
    UNION ALL
    SELECT turns.turn, turns.released_on, offers.live_release,
           CASE WHEN NOT suite_passed THEN 'failed' WHEN against IS NOT NULL THEN 'held' ELSE 'published' END,
           if(suite_passed AND against IS NULL, turns.released_on, offers.live_release)
    FROM offers
    JOIN turns ON turns.turn = offers.turn + 1
    LEFT JOIN rewritten ON rewritten.released_on = turns.released_on AND against = offers.live_release
)
SELECT released_on, metric, coalesce(shared, 0) AS shared_values, coalesce(moved, 0) AS moved_values,
       decision, live_release
FROM (SELECT *, unnest(['home', 'rent']) AS metric FROM offers WHERE turn > 0)
LEFT JOIN revisions USING (released_on, live_before, metric)
