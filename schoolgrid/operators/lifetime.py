"""Lifetime fields of sector locations: years in operation, decades, label, status, period."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from schoolgrid.functions import dates as D
from schoolgrid.functions import status as ST
from schoolgrid.operators import classify as C

LIFETIME_COLUMNS = [
    "years_of_operation", "decade_opened", "decade_closed", "facility_type",
    "location_status", "operation_period",
]


def lifetime_fields(locations: DataFrame, book: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Add the lifetime columns to sector locations; a null opening date keeps its row.

    Everything is a native expression plus the broadcast label lookup, so the
    step is narrow: no shuffle.
    """
    out = locations.withColumns({
        "years_of_operation": D.years_of_operation("dt_in_bedrijf", "dt_uit_bedrijf", as_of),
        "decade_opened": D.decade_label("dt_in_bedrijf"),
        "decade_closed": D.decade_label("dt_uit_bedrijf"),
        "location_status": ST.location_status("dt_uit_bedrijf", as_of),
        "operation_period": D.operation_period("dt_in_bedrijf", "dt_uit_bedrijf"),
    })
    return C.facility_type(out, book)
