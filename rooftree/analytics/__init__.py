"""Market analytics on cleaned monthly time series (see `operators.series`).

`monthly_df` arguments have one row per region and month with a `cents` column, and are also keyed by `metric`
where the docstring mentions metrics. `home_rent_df` arguments have `home` and `rent` columns instead.
"""
