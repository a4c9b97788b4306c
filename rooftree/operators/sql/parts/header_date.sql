-- The date that the column `header` names in one of the standard formats, or null.
try_strptime(
    CASE
        WHEN regexp_full_match(header, '\d{4}-\d\d-\d\d') THEN header
        WHEN regexp_full_match(header, '\d{4}-\d\d') THEN header || '-01'
        WHEN regexp_full_match(header, '\d{4}/\d\d/\d\d') THEN replace(header, '/', '-')
        WHEN regexp_full_match(header, '\d{8}') THEN concat_ws('-', header[1:4], header[5:6], header[7:8])
        WHEN regexp_full_match(header, '\d\d?/\d\d?/\d{4}') THEN regexp_replace(header, '(.*)/(.*)/(.*)', '\3-\1-\2')
        WHEN regexp_full_match(header, '\d{4}') THEN header || '-01-01'
    END,
    '%Y-%m-%d'
)::DATE
