SELECT region_type, date, side,
       (row_number() OVER (
           PARTITION BY region_type, date, side ORDER BY if(side = 'top', -exact_order, exact_order), region_id
       ))::INT AS place,
       region_id, region_name, growth
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM ($yearly_growths) WHERE metric = 'home')
JOIN region_directory USING (region_id)
WHERE region_type IS NOT NULL
QUALIFY place <= 10
