"""Declared schemas and readers for the register's inputs.

Every register and programme field is read as text, dates included, so that
nothing is lost to type inference; cleaning decides what each text means.
Readers select the columns a job needs by name, which lets the source carry
extra columns in any order.  Parquet, CSV and the programme file's
Windows-1252 CSV are supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


S = T.StringType()

REGISTER_TEXT_COLUMNS = [
    "nr_administratie", "code_functie", "code_soort", "naam_volledig",
    "naam_straat_vest", "nr_huis_vest", "nr_huis_toev_vest", "postcode_vest",
    "naam_plaats_vest", "provincie_vest", "dt_in_bedrijf", "dt_uit_bedrijf",
    "dt_begin_record", "dt_einde_record", "code_stand_record",
]

# The organisation register: file position plus every field as text.
REGISTER_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(c, S) for c in REGISTER_TEXT_COLUMNS]
    + [T.StructField("internetadres", S)]
)

# The change feed: delivery order and extract time, then the register fields.
CHANGES_SCHEMA = T.StructType(
    [T.StructField("change_id", T.LongType()), T.StructField("extract_ts", T.TimestampType())]
    + [T.StructField(c, S) for c in REGISTER_TEXT_COLUMNS]
    + [T.StructField("internetadres", S)]
)

PROGRAMME_COLUMNS = [
    "opleidingscode", "onderwijssector", "onderwijstype", "soort_opleiding_mbo",
    "naam", "omschrijving", "begindatum", "einddatum", "datum_laatste_wijziging",
    "niveau", "leerweg",
]
PROGRAMME_SCHEMA = T.StructType([T.StructField(c, S) for c in PROGRAMME_COLUMNS])

# Header names of the original programme file, mapped to the column names used here.
PROGRAMME_HEADERS = {
    "Opleidingscode": "opleidingscode", "Onderwijssector": "onderwijssector",
    "Onderwijstype": "onderwijstype", "Soort opleiding MBO": "soort_opleiding_mbo",
    "Naam": "naam", "Omschrijving": "omschrijving", "Begindatum": "begindatum",
    "Einddatum": "einddatum", "Datum laatste wijziging": "datum_laatste_wijziging",
    "Niveau": "niveau", "Leerweg": "leerweg",
}

GEOCODED_SCHEMA = T.StructType([
    T.StructField("geo_id", T.LongType()), T.StructField("education_sector", S),
    T.StructField("full_address", S), T.StructField("postcode", S),
    T.StructField("geocode_query", S), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("geocoded_at", T.TimestampType()),
])

REPLIES_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()), T.StructField("query", S),
    T.StructField("outcome", S), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("replied_at", T.TimestampType()),
])

CODEBOOK_SCHEMA = T.StructType([
    T.StructField("code", S), T.StructField("sector_clean", S),
    T.StructField("institution_type", S), T.StructField("sector_split", S),
    T.StructField("facility_type", S), T.StructField("audit_sectors", T.ArrayType(S)),
    T.StructField("is_location", T.BooleanType()),
])


# Marker no field holds; an unquoted empty field is read as this and so as null.
_NO_FIELD = "\u0001"

# Fields as they are written: doubled quotes, padding kept, and an unquoted empty field apart from a quoted one.
_AS_WRITTEN = {"escape": '"', "nullValue": _NO_FIELD, "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet with a declared schema; only the declared columns are read, and all of them must be there."""
    there = spark.read.parquet(path).columns
    missing = [c for c in _names(schema) if c not in there]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")
    return spark.read.schema(schema).parquet(path).select(*_names(schema))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet table and return it read back."""
    df.write.mode("overwrite").parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.parquet(path)


def read_text_csv(spark: SparkSession, path: str | list[str], columns: list[str], *, encoding: str = "UTF-8",
                  rename: Callable[[str], str] = str) -> DataFrame:
    """CSV with a header, every field as text, columns selected by header name.

    rename turns a header name into a column name.

    Quotes are doubled (RFC 4180), values may span lines, and padding is kept.
    An unquoted empty field is null and a quoted one ("") the empty text.
    A CSV schema applies by position, so the header is read as written and
    the needed columns are then picked by name.
    """
    df = (spark.read.option("header", True).option("multiLine", True)
          .option("encoding", encoding).option("inferSchema", False).options(**_AS_WRITTEN)
          .csv(path))
    places = _places(df.columns, columns, rename, path)
    return df.select(*[F.col(f"`{df.columns[i]}`").alias(c) for c, i in places.items()])


def _places(headers: Sequence[str], columns: list[str], rename: Callable[[str], str], path: str | list[str]) -> dict[str, int]:
    """Where the needed columns stand in a header."""
    places = {rename(c): i for i, c in enumerate(headers)}
    missing = [c for c in columns if c not in places]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")
    return {c: places[c] for c in columns}


def text_csv_fields(text: str, headers: Sequence[str], columns: list[str], *, path: str | list[str],
                    rename: Callable[[str], str] = str) -> Column:
    """The needed columns of a CSV record held as text, read like read_text_csv; a generator of one row."""
    places = _places(headers, columns, rename, path)
    names = {i: c for c, i in places.items()}
    schema = ", ".join(f"`{names.get(i, f'_other_{i}')}` string" for i in range(len(headers)))
    return F.inline(F.array(F.from_csv(text, schema, {**_AS_WRITTEN, "multiLine": "true", "lineSep": "\n"})))


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """The organisation register (Parquet or CSV) with its declared all-text schema.

    Files as delivered have no line_no; load_register_files in
    schoolgrid.sources.register_files numbers their records.
    """
    if path.rstrip("/").endswith(".csv"):
        df = read_text_csv(spark, path, _names(REGISTER_SCHEMA), rename=str.lower)
        return df.withColumn("line_no", F.col("line_no").cast("long"))
    return read_parquet(spark, path, REGISTER_SCHEMA)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The register change feed read as one batch."""
    return read_parquet(spark, path, CHANGES_SCHEMA)


def read_programmes(spark: SparkSession, path: str) -> DataFrame:
    """The study-programme register (Parquet, or the original Windows-1252 CSV)."""
    if path.rstrip("/").endswith(".csv"):
        return read_cp1252_csv(spark, path, PROGRAMME_COLUMNS, rename=lambda c: PROGRAMME_HEADERS.get(c, c))
    return read_parquet(spark, path, PROGRAMME_SCHEMA)


def read_geocoded(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, GEOCODED_SCHEMA)


def read_replies(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, REPLIES_SCHEMA)


def read_codebook(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, CODEBOOK_SCHEMA)


def read_stage_table(spark: SparkSession, path: str, sector: str | None = None) -> DataFrame:
    """A stage table written partitioned by education_sector, whole or for one sector.

    The sector filter is a partition filter, so only that sector's folder is read.
    """
    df = spark.read.parquet(path)
    return df.where(F.col("education_sector") == sector) if sector else df


# Windows-1252 differs from ISO-8859-1 only in bytes 0x80-0x9F.  Reading the
# file as ISO-8859-1 yields U+0080-U+009F for those bytes; this pair of strings
# maps each of them to its Windows-1252 character.  The five bytes that
# Windows-1252 leaves undefined keep their control character.  Built by rule
# from Python's codec.
def _cp1252_high_block() -> tuple[str, str]:
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


CP1252_FROM, CP1252_TO = _cp1252_high_block()


def decode_cp1252(c):
    """Turn text decoded as ISO-8859-1 into its Windows-1252 reading."""
    return F.translate(c, CP1252_FROM, CP1252_TO)


def encode_cp1252(c):
    """Prepare text for writing as ISO-8859-1 so that the bytes read as Windows-1252."""
    return F.translate(c, CP1252_TO, CP1252_FROM)


def read_cp1252_csv(spark: SparkSession, path: str, columns: list[str], *,
                    rename: Callable[[str], str] = str) -> DataFrame:
    """A Windows-1252 CSV: read as ISO-8859-1, then map 0x80-0x9F to their characters."""
    df = read_text_csv(spark, path, columns, encoding="ISO-8859-1", rename=rename)
    return df.select(*[decode_cp1252(F.col(c)).alias(c) for c in columns])


def write_csv(df: DataFrame, path: str, *, mode: str = "overwrite",
              partition_by: list[str] | None = None, encoding: str = "UTF-8") -> None:
    """CSV with a header that survives a round trip: padding, quotes and line breaks kept.

    Quotes are doubled rather than backslash-escaped, and leading or trailing
    spaces are written as they are.  An empty text is written as "" and a
    null as nothing, so the two stay apart when read back.
    """
    w = (df.write.mode(mode).option("header", True).option("escape", '"')
         .option("quoteAll", False).option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("dateFormat", "yyyy-MM-dd").option("encoding", encoding))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv_as(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a CSV written by write_csv, with its declared types.

    An unquoted empty field is null and a quoted one ("") is the empty text.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("nullValue", _NO_FIELD).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("dateFormat", "yyyy-MM-dd")
            .option("enforceSchema", False)
            .csv(path))
