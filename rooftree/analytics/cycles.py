"""Market cycle analysis: phases, drawdowns and recoveries, momentum, and event impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from rooftree.functions.money import from_cents
from rooftree.functions.months import month_end, month_number
from rooftree.operators.series import series_window, with_run_id, with_yearly_growth
from rooftree.operators.skew import lookup_join


def market_phases(
    monthly_df: DataFrame, stagnation_pct: int = 2, min_sustained_months: int = 12
) -> DataFrame:
    """Segment each region's history into periods of `decline`, `stagnation`, `recovery` and `growth`.

    Year-over-year growth within `stagnation_pct` of zero is stagnation. Higher growth counts as recovery
    while the value is below a previous peak.
    """
    growth_df = with_yearly_growth(monthly_df).withColumn(
        "peak", F.max("cents").over(series_window())
    )
    change = 100 * (growth_df.cents - growth_df.year_ago)
    tolerance = stagnation_pct * growth_df.year_ago
    phase = (
        when(change < -tolerance, "decline")
        .when(change <= tolerance, "stagnation")
        .when(growth_df.cents < growth_df.peak, "recovery")
        .otherwise("growth")
    )
    classified_df = growth_df.filter(growth_df.year_ago.isNotNull()).withColumn(
        "phase", phase
    )
    periods_df = (
        with_run_id(classified_df, "phase")
        .groupBy("region_id", "phase", "run")
        .agg(
            month_end(F.min("month")).alias("start_month"),
            month_end(F.max("month")).alias("end_month"),
            count("*").cast("int").alias("month_count"),
            avg("growth").alias("mean_growth"),
        )
    )
    is_sustained = (periods_df.month_count >= min_sustained_months).alias("sustained")
    return periods_df.select(
        "region_id",
        "start_month",
        "end_month",
        "phase",
        "month_count",
        "mean_growth",
        is_sustained,
    )


def find_drawdowns(monthly_df: DataFrame, min_depth_pct: int = 5) -> DataFrame:
    """Return each drawdown of at least `min_depth_pct` from the running peak, with its trough and recovery."""
    window = series_window()
    peaks_df = monthly_df.withColumns(
        {"peak": F.max("cents").over(window), "next_month": lead("month").over(window)}
    )
    # Key each drawdown by the last month at the preceding peak.
    peaks_df = peaks_df.withColumn(
        "peaked",
        F.max(when(peaks_df.cents == peaks_df.peak, peaks_df.month)).over(window),
    )
    drawdowns_df = (
        peaks_df.filter(peaks_df.cents < peaks_df.peak)
        .groupBy("region_id", "peaked", "peak")
        .agg(
            F.min(struct("cents", "month")).alias("trough"),
            max_by("next_month", "month").alias("recovered"),
        )
    )
    loss = drawdowns_df.peak - drawdowns_df.trough.cents
    return drawdowns_df.filter(100 * loss >= min_depth_pct * drawdowns_df.peak).select(
        "region_id",
        month_end("peaked").alias("peak_month"),
        from_cents("peak").alias("peak_value"),
        month_end("trough.month").alias("trough_month"),
        from_cents("trough.cents").alias("trough_value"),
        (loss / drawdowns_df.peak).alias("depth"),
        month_end("recovered").alias("recovery_month"),
        (drawdowns_df.recovered - drawdowns_df.peaked).alias("months_to_recover"),
    )


def compute_momentum(
    monthly_df: DataFrame, short_months: int = 3, long_months: int = 12
) -> DataFrame:
    """Compare short and long moving averages and flag crossovers. Rows with gaps in the long window are dropped."""
    window = series_window()
    sums_df = monthly_df.withColumns(
        {
            "short_sum": F.sum("cents").over(window.rowsBetween(1 - short_months, 0)),
            "long_sum": F.sum("cents").over(window.rowsBetween(1 - long_months, 0)),
            "unbroken": monthly_df.month - lag("month", long_months - 1).over(window)
            == long_months - 1,
        }
    )
    # Cross-multiply so the two means can be compared exactly as integers.
    short_scaled = sums_df.short_sum * long_months
    long_scaled = sums_df.long_sum * short_months
    direction = (
        when(short_scaled > long_scaled, "up")
        .when(short_scaled < long_scaled, "down")
        .otherwise("flat")
    )
    signals_df = sums_df.filter("unbroken").withColumn("direction", direction)
    direction_changed = (lag("month").over(window) == signals_df.month - 1) & (
        lag("direction").over(window) != signals_df.direction
    )
    return signals_df.select(
        "region_id",
        month_end("month").alias("date"),
        (signals_df.short_sum / (100 * short_months)).alias("short_mean"),
        (signals_df.long_sum / (100 * long_months)).alias("long_mean"),
        (short_scaled / long_scaled).alias("momentum"),
        "direction",
        coalesce(direction_changed, lit(False)).alias("turned"),
    )


def compute_event_window_means(
    monthly_df: DataFrame,
    directory_df: DataFrame,
    events_df: DataFrame,
    window_months: int = 12,
) -> DataFrame:
    """Compute each affected region's mean value before and after each event, excluding the event month.

    Events are exploded to one row per window month, which turns a range join into an equi-join.
    """
    offsets = explode(
        array_remove(sequence(lit(-window_months), lit(window_months)), 0)
    )
    exploded_df = events_df.filter(events_df.start_date.isNotNull()).withColumn(
        "shift", offsets
    )
    event_months_df = exploded_df.select(
        (month_number("start_date") + exploded_df.shift).alias("month"),
        "event_id",
        exploded_df.state_name.alias("event_state"),
        (exploded_df.shift < 0).alias("is_before"),
    )
    with_state_df = monthly_df.join(
        directory_df.select("region_id", "state_name"), "region_id", "left"
    )
    joined_df = lookup_join(with_state_df, event_months_df, ["month"])
    joined_df = joined_df.filter(
        joined_df.event_state.isNull() | (joined_df.event_state == joined_df.state_name)
    )
    cents_before = when(joined_df.is_before, joined_df.cents)
    cents_after = when(~joined_df.is_before, joined_df.cents)
    means_df = joined_df.groupBy("event_id", "region_id").agg(
        count(cents_before).cast("int").alias("months_before"),
        count(cents_after).cast("int").alias("months_after"),
        (avg(cents_before) / 100).alias("mean_before"),
        (avg(cents_after) / 100).alias("mean_after"),
    )
    return means_df.dropna().withColumn(
        "level_ratio", means_df.mean_after / means_df.mean_before
    )
