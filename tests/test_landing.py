"""Test that loading delivered files quarantines invalid headers, records and values."""

import datetime as dt

from rooftree.operators.deliveries import Deliveries
from rooftree.plans import landing
from rooftree.runtime.session import create_small_dataframe
from rooftree.sources.warehouse import Warehouse
from tests.support import collect_multiset

# Synthetic CSV files that are intentionally malformed.
FILES = [
    (
        1,
        "RegionID,Note,2020-01-31\n1,fine,5\n2,fine,NA\n3,too,many,fields\n4,fine, abc\n5,fine,1e11",
    ),
    (2, "RegionID,2020-13-01,Area-Code\n1,junk,\n2,,\n3,,"),
    (3, "RegionID,202001"),
]


def test_quarantines_each_error_once_with_source_location(tight_spark, tmp_path):
    warehouse = Warehouse(tight_spark, str(tmp_path))
    files_df = create_small_dataframe(
        tight_spark, FILES, "file_id bigint, csv_text string"
    )
    assert landing.load_deliveries(warehouse, files_df) == 1
    assert collect_multiset(warehouse.read(landing.LANDING_QUARANTINE)) == {
        (1, 3, None, "overlong_record", "3,too,many,fields"): 1,
        (1, 4, dt.date(2020, 1, 31), "not_a_number", " abc"): 1,
        (1, 5, dt.date(2020, 1, 31), "overflow", "1e11"): 1,
        (2, None, None, "bad_header", "2020-13-01"): 1,
        (2, None, None, "bad_header", "Area-Code"): 1,
        (3, None, None, "bad_header", "202001"): 1,
    }
    assert collect_multiset(Deliveries(files_df).overlong_records()) == {
        (1, 3, "3,too,many,fields"): 1
    }
