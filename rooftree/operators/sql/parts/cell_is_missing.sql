-- Whether the column `cell` holds no value.
(cell IS NULL OR lower(trim(cell, ' ')) IN ('', 'na', 'n/a', 'nan', 'null'))
