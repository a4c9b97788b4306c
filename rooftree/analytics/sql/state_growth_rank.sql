WITH states AS ($chained_state_index),
growths AS (
    SELECT a.state, a.date, a.index_value / b.index_value - 1 AS growth
    FROM states a
    JOIN states b ON a.state = b.state AND b.date = last_day(a.date - INTERVAL 1 YEAR)
)
SELECT *, (rank() OVER (PARTITION BY date ORDER BY round(growth, 9) DESC))::INT AS growth_rank,
       count(*) OVER (PARTITION BY date) AS state_count
FROM growths
