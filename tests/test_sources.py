"""CSV round trips and the Windows-1252 programme file."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from schoolgrid.sources import tables as S
from schoolgrid.sources.register_files import load_register_files


def test_csv_round_trip_keeps_padding_quotes_and_line_breaks(spark, scratch):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("years", T.DoubleType()),
                           T.StructField("opened", T.DateType())])
    rows = [(' padded "quoted" ', 1.5, dt.date(1985, 8, 1)), ("two\nlines", None, None),
            ("", -0.1, dt.date(9999, 12, 31)), (None, 10.0, None), ("comma, inside", 3.0, None)]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "out")
    S.write_csv(df.coalesce(1), path)
    back = S.read_csv_as(spark, path, schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_cp1252_programme_file(spark, scratch):
    path = os.path.join(scratch, "programmes.csv")
    header = ",".join(S.PROGRAMME_HEADERS)
    # A made-up programme row; the description holds bytes 0x80 (euro), 0x92 (quote) and 0xEB (e-diaeresis).
    body = b'1,MBO,mbo,bol,Naam,"Prijs \x80 5 \x92s cre\xebren ",1-8-2000,,1-8-2000,2,BOL\n'
    with open(path, "wb") as f:
        f.write(header.encode("cp1252") + b"\n" + body)
    df = S.read_programmes(spark, path)
    row = df.collect()[0]
    assert row.omschrijving == "Prijs € 5 ’s creëren "
    assert row.soort_opleiding_mbo == "bol" and row.leerweg == "BOL"


def test_register_reader_tolerates_extra_columns(spark, scratch):
    path = os.path.join(scratch, "register.csv")
    cols = ["extra"] + ["line_no"] + S.REGISTER_TEXT_COLUMNS + ["internetadres"]
    with open(path, "w") as f:
        f.write(",".join(cols) + "\n")
        f.write(",".join(["x", "1"] + ["v"] * (len(cols) - 2)) + "\n")
    df = S.read_register(spark, path)
    assert df.columns == [f.name for f in S.REGISTER_SCHEMA.fields]
    assert df.collect()[0].line_no == 1


def test_stage_table_for_one_sector(spark, scratch):
    df = spark.createDataFrame([(1, "primary"), (2, "higher"), (3, "higher")], "line_no long, education_sector string")
    path = os.path.join(scratch, "stage")
    df.write.partitionBy("education_sector").parquet(path)
    one = S.read_stage_table(spark, path, "higher")
    assert sorted(r.line_no for r in one.collect()) == [2, 3]
    assert "PartitionFilters: [isnotnull(education_sector" in one._jdf.queryExecution().executedPlan().toString()
    assert S.read_stage_table(spark, path).count() == 3


def delivered(folder, name, columns, *records):
    """A register file as delivered: upper-case headers, and for each record the fields that are not 'v'."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow([c.upper() for c in columns])
        out.writerows([[record.get(c, "v") for c in columns] for record in records])


def test_delivered_files_number_their_records_in_path_order(spark, scratch):
    folder = os.path.join(scratch, "delivery 2025")
    # A long first file, then one with other column order and further columns.
    long = [{"naam_volledig": f" school {i},\n\"{i}\" "} for i in range(1, 501)]
    delivered(folder, "a.csv", S.REGISTER_TEXT_COLUMNS, *long)
    delivered(folder, "b.csv", ["extra", *reversed(S.REGISTER_TEXT_COLUMNS)],
              {"naam_volledig": "NA", "code_soort": "VOS"}, {"naam_volledig": "NA ", "code_soort": ""})
    rows = load_register_files(spark, folder, os.path.join(scratch, "loaded")).orderBy("record_no").collect()
    assert [r.record_no for r in rows] == list(range(1, 503))
    assert [r.naam_volledig for r in rows] == [r["naam_volledig"] for r in long] + [None, "NA "]
    assert [r.code_soort for r in rows[-2:]] == ["VOS", None]


def test_a_large_delivered_file_is_read_by_many_tasks(spark, scratch):
    folder = os.path.join(scratch, "delivery")
    # Made-up names: over many lines, with blank ones, with quotes, and one that looks like the end of a record.
    names = ["plain", "two\nlines", 'three\n\n"lines", and more', "a,b\n" * 60 + "end", '"', 'v,v\n"v","v', ' "padded" ']
    records = [{"naam_volledig": f"{names[i % len(names)]}{i}"} for i in range(400)]
    delivered(folder, "a.csv", S.REGISTER_TEXT_COLUMNS, *records)
    with open(os.path.join(folder, "a.csv"), "a") as f:  # a quote within an unquoted field is a sign like others
        f.write("\n" + ",".join(['12" v'] * len(S.REGISTER_TEXT_COLUMNS)) + "\n" + ",".join(["last"] * len(S.REGISTER_TEXT_COLUMNS)) + "\n")
    with open(os.path.join(folder, "a.csv"), newline="") as f, open(os.path.join(folder, "b.csv"), "w", newline="") as other:
        other.write(f.read().replace("\n", "\r\n"))
    plain = [[r.naam_volledig for r in S.read_text_csv(spark, os.path.join(folder, name), S.REGISTER_TEXT_COLUMNS, rename=str.lower).collect()]
             for name in ("a.csv", "b.csv")]
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, 1000)
    try:
        rows = load_register_files(spark, folder, os.path.join(scratch, "loaded")).orderBy("record_no").collect()
    finally:
        spark.conf.set(size, before)
    assert [r.record_no for r in rows] == list(range(1, 805))
    assert [r.naam_volledig for r in rows] == plain[0] + plain[1]
    assert plain[0] == [r["naam_volledig"] for r in records] + ['12" v', "last"]
    assert {r.code_stand_record for r in rows} == {"v", '12" v', "last"}
    lines = spark.read.parquet(os.path.join(scratch, "loaded", "lines"))
    assert lines.groupBy("file", "block").count().count() > 20


def test_a_delivered_file_without_a_required_column_is_refused(spark, scratch):
    folder = os.path.join(scratch, "delivery")
    delivered(folder, "a.csv", S.REGISTER_TEXT_COLUMNS, {})
    delivered(folder, "b.csv", S.REGISTER_TEXT_COLUMNS[1:], {})
    with pytest.raises(ValueError, match="b.csv.*nr_administratie"):
        load_register_files(spark, folder, os.path.join(scratch, "loaded"))
