"""Classify the headers of a wide-format panel as region ID columns or month columns."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_to_date, when, year

# Maps source ID headers to raw layer column names.
STANDARD_NAMES = {
    "RegionID": "region_id",
    "SizeRank": "size_rank",
    "RegionName": "region_name",
    "RegionType": "region_type",
    "StateName": "state_name",
}

# Supported month header formats: each Spark date pattern maps to a regex the header must match before parsing.
# A missing month or day defaults to 1.
MONTH_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy-MM": r"\d{4}-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "yyyyMMdd": r"\d{8}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "yyyy": r"\d{4}",
}


@dataclass(frozen=True)
class HeaderRules:
    """Rules for classifying each header as `id`, `month` or `bad_month`.

    By default, month headers are detected heuristically, which misclassifies headers such as `Area-Code`
    and `Jan 2020`. If `id_columns` is set, all remaining headers are expected to be months instead.
    If `keep_extra_ids` is set, raw tables also keep ID columns that have no standard name.
    """

    id_columns: tuple[str, ...] | None = None
    extra_formats: tuple[str, ...] = ()
    keep_extra_ids: bool = False

    def role(self, header: Column) -> Column:
        return (
            when(self._is_id(header), "id")
            .when(self.date(header).isNotNull(), "month")
            .otherwise("bad_month")
        )

    def date(self, header: Column) -> Column:
        """Parse a month header as a date. Return null for `id` and `bad_month` headers."""
        parsed = coalesce(
            *[
                when(header.rlike(rf"\A{regex}\z"), try_to_date(header, date_format))
                for date_format, regex in MONTH_FORMATS.items()
            ],
            *[try_to_date(header, date_format) for date_format in self.extra_formats],
        )
        return when(~self._is_id(header) & year(parsed).between(1, 9999), parsed)

    def _is_id(self, header: Column) -> Column:
        if self.id_columns is not None:
            return header.isin(*self.id_columns)
        return ~looks_like_month(header)


DEFAULT_HEADER_RULES = HeaderRules()


def looks_like_month(header: Column) -> Column:
    """Match digits with optional dashes and slashes, or seven or more characters where the fifth is a dash."""
    return header.rlike(r"(?s)\A(?:[-/]*+[0-9][-/0-9]*+\z|.{4}-.{2})")


def standardize_header(header: Column) -> Column:
    """Map an ID header to its raw layer column name, leaving unknown headers unchanged."""
    name_map = create_map(
        *[lit(text) for pair in STANDARD_NAMES.items() for text in pair]
    )
    return coalesce(name_map[header], header)


def to_snake_case(header: str) -> str:
    """Convert an extra ID header to snake_case, e.g. `CountyName` to `county_name` or `Area-Code` to `area_code`."""
    return re.sub(r"\W+|(?<=[a-z0-9])(?=[A-Z])", "_", header).lower()


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, so dots, dashes and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
