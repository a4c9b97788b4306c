-- Updates that name a region, a date and a known metric, each once.
SELECT DISTINCT * FROM value_updates
WHERE region_id IS NOT NULL AND date IS NOT NULL AND metric IN ('home', 'rent')
