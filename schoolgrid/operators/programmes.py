"""The catalogue of study programmes: one row per programme code, from all versions in the programme file."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolgrid.functions import dates as D
from schoolgrid.operators.cleaning import CLEAN_PROGRAMME_COLUMNS, clean_programmes

CATALOGUE_COLUMNS = ["opleidingscode", *[c for c in CLEAN_PROGRAMME_COLUMNS if c != "opleidingscode"], "first_begindatum", "versions"]
# Texts that decide between versions with the same dates.
DECIDING = ["onderwijssector", "onderwijstype", "soort_opleiding_mbo", "naam", "omschrijving", "niveau", "leerweg"]


def _last(value: Column, falling: bool = False) -> Column:
    """A value as part of an order with nulls last; a date counts down if the latest comes first."""
    return F.struct(value.isNull().alias("missing"), (-F.unix_date(value) if falling else value).alias("value"))


def programme_catalogue(programmes: DataFrame, as_of: _dt.date) -> DataFrame:
    """The current version of every programme code, cleaned, with its first begin date and number of versions.

    The version changed last is the current one, then the one that began last,
    then the one that ends first.  Identical rows are one version.  The choice is
    an aggregate with partial results, so a code with very many rows costs little.
    """
    begin = D.parse_dmy("begindatum")
    order = F.struct(_last(D.parse_dmy("datum_laatste_wijziging"), True).alias("changed"), _last(begin, True).alias("begin"),
                     _last(D.open_end(D.parse_dmy("einddatum"))).alias("end"), *[_last(F.col(c)).alias(c) for c in DECIDING])
    rows = programmes.distinct()
    current = rows.groupBy("opleidingscode").agg(
        F.min_by(F.struct(*[c for c in rows.columns if c != "opleidingscode"]), order).alias("current"),
        F.min(begin).alias("first_begindatum"), F.count("*").alias("versions"))
    extra = ["first_begindatum", "versions"]
    return clean_programmes(current.select("opleidingscode", "current.*", *extra), as_of, keep=extra).select(*CATALOGUE_COLUMNS)
