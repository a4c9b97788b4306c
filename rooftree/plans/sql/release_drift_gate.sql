WITH RECURSIVE staged AS (
    SELECT * FROM release_archive WHERE state_name IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL
), coverage AS (
    SELECT released_on, metric, count(DISTINCT region_id) AS regions, count(DISTINCT last_day(date))::INT AS months
    FROM (SELECT released_on, unnest(['home', 'rent']) AS metric FROM ($release_suites))
    LEFT JOIN staged USING (released_on, metric)
    GROUP BY ALL
), shrunk AS (
    SELECT DISTINCT offered.released_on, live.released_on AS against
    FROM coverage offered JOIN coverage live USING (metric)
    WHERE 10 * offered.regions < 9 * live.regions OR 10 * offered.months < 9 * live.months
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
    LEFT JOIN shrunk ON shrunk.released_on = turns.released_on AND against = offers.live_release
), marts AS (
    SELECT released_on AS live_release, count(*) AS live_rows
    FROM (FROM staged WHERE metric = 'home')
    LEFT JOIN (FROM staged WHERE metric = 'rent') USING (released_on, region_id, date)
    GROUP BY ALL
)
SELECT offers.released_on, own.metric, own.regions AS region_count, own.months AS month_count,
       live.regions AS live_regions, live.months AS live_months, decision, live_release, live_rows
FROM offers
JOIN coverage own ON own.released_on = offers.released_on
LEFT JOIN coverage live ON live.released_on = live_before AND live.metric = own.metric
LEFT JOIN marts USING (live_release)
