WITH published AS (
    SELECT * FROM ($valid_updates)
    QUALIFY update_id = max(update_id) OVER (PARTITION BY metric, region_id, date, published_at)
), changes AS (
    SELECT * FROM published
    WINDOW versions AS (PARTITION BY metric, region_id, date ORDER BY published_at)
    QUALIFY row_number() OVER versions = 1 OR amount IS DISTINCT FROM lag(amount) OVER versions
)
SELECT metric, region_id, date, (row_number() OVER versions)::INT AS version_no, amount, update_id,
       published_at AT TIME ZONE 'UTC' AS valid_from,
       (lead(published_at) OVER versions) AT TIME ZONE 'UTC' AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY metric, region_id, date ORDER BY published_at)
