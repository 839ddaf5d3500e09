"""Cleaning of raw register and programme records.

Both cleanings are row-wise: every column is a native expression and the
only join is the broadcast code book, so a register of any size is cleaned
in one pass with no shuffle.  No row is ever removed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from schoolgrid.functions import dates as D
from schoolgrid.functions import status as ST
from schoolgrid.functions import text as TX
from schoolgrid.operators import classify as C

CLEAN_ORGANIZATION_COLUMNS = [
    "line_no", "nr_administratie", "code_functie", "code_soort", "education_sector",
    "institution_type", "naam_volledig", "full_address", "postcode_vest",
    "naam_plaats_vest", "provincie_vest", "dt_in_bedrijf", "dt_uit_bedrijf",
    "is_active", "code_stand_record",
]

CLEAN_PROGRAMME_COLUMNS = [
    "onderwijssector", "education_sector", "education_type", "onderwijstype",
    "opleidingscode", "naam", "omschrijving", "begindatum", "einddatum",
    "is_active", "niveau", "leerweg",
]


def clean_register_fields(df: DataFrame, as_of: _dt.date | str,
                          open_from: _dt.date = D.OPEN_END_FROM) -> DataFrame:
    """Address text, postcode, opening and closing dates and activity of raw records."""
    return df.withColumns({
        "full_address": TX.build_address("naam_straat_vest", "nr_huis_vest", "nr_huis_toev_vest"),
        "postcode_vest": TX.clean_postcode("postcode_vest"),
        "dt_in_bedrijf": D.parse_dmy("dt_in_bedrijf"),
        "dt_uit_bedrijf": D.open_end(D.parse_dmy("dt_uit_bedrijf"), open_from),
    }).withColumn("is_active", ST.is_active("dt_uit_bedrijf", as_of))


def clean_organizations(register: DataFrame, book: DataFrame, as_of: _dt.date | str,
                        keep: list[str] | None = None) -> DataFrame:
    """Clean and classify every raw register record; one row out per row in.

    The sector and institution type come from the cleaning columns of the
    code book ('' for unknown codes).  ``keep`` names extra input columns to
    carry along (for example a change id).
    """
    out = C.classify_organizations(clean_register_fields(register, as_of), book)
    return out.select(*CLEAN_ORGANIZATION_COLUMNS, *(keep or []))


def clean_programmes(programmes: DataFrame, as_of: _dt.date | str,
                     open_from: _dt.date = D.OPEN_END_FROM, keep: list[str] | None = None) -> DataFrame:
    """Clean and classify every raw programme record; repeated rows stay repeated.  ``keep`` names columns to carry along."""
    out = programmes.withColumns({
        "education_sector": C.map_programme_sector("onderwijssector"),
        "begindatum": D.parse_dmy("begindatum"),
        "einddatum": D.open_end(D.parse_dmy("einddatum"), open_from),
    })
    out = out.withColumns({
        "is_active": ST.is_active("einddatum", as_of),
        "education_type": C.programme_type("education_sector", "soort_opleiding_mbo", "onderwijstype"),
    })
    return out.select(*CLEAN_PROGRAMME_COLUMNS, *(keep or []))
