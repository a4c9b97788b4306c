-- The amount in the column `cell`, or null.
CASE WHEN $cell_is_number THEN try_cast(trim(cell, ' ') AS DECIMAL(12, 2)) END
