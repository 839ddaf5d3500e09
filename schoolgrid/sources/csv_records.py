"""Records of large CSV files whose values may span lines, found by many tasks.

A file is read line by line in blocks, each by a task of its own.  Whether a
block begins inside a quoted value depends on all the text before it.  So every
block is followed for both cases, and the ends of the blocks before it tell
which one holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schoolgrid.session import bounded_broadcast
from schoolgrid.sources import tables as S

# A field on one line: quoted with doubled quotes inside, or as it is.  What follows a closing quote belongs to the field.
_FIELD = r'(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)'
_OPEN = r'"(?:[^"]|"")*'
# Lines that end inside a quoted value if they begin outside of one, and if they begin inside.
_OPENS = rf"^(?:{_FIELD},)*{_OPEN}$"
_STAYS = rf'^(?:[^"]|"")*(?:"(?:[^",][^,]*)?,(?:{_FIELD},)*{_OPEN})?$'

# For a block that begins outside (0) or inside (1) a value: the line's record, counted from the block's start, whether
# the line is all of it, and whether the line ends inside a value.  A blank line between records has no record.
_FOLLOWED = [f"{name}_{case} {kind}" for case in (0, 1) for name, kind in (("record", "long"), ("whole", "boolean"), ("open", "boolean"))]


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, inside, records = None, [False, True], [0, 0]
    for batch in batches:
        text = batch.column("text").cast(pa.binary())
        # Lines without quotes, which are most, change nothing.
        quoted = pc.match_substring(text, '"')
        quotes = text.filter(quoted)
        opens = pc.replace_with_mask(pa.repeat(False, len(text)), quoted, pc.match_substring_regex(quotes, _OPENS))
        stays = pc.replace_with_mask(pa.repeat(True, len(text)), quoted, pc.match_substring_regex(quotes, _STAYS))
        lines = zip(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()),
                    pc.is_in(text, pa.array([b"", b"\r"])).to_pylist(), opens.to_pylist(), stays.to_pylist())
        found = [[] for _ in _FOLLOWED]
        for here, blank, opens, stays in lines:
            if here != block:
                block, inside, records = here, [False, True], [0, 0]
            for case in (0, 1):
                began_inside = inside[case]
                inside[case] = stays if began_inside else opens
                records[case] += not began_inside and not blank
                record, whole, open_ = found[3 * case:3 * case + 3]
                record.append(None if blank and not began_inside else records[case])
                whole.append(not began_inside and not inside[case])
                open_.append(inside[case])
        kinds = [pa.int64(), pa.bool_(), pa.bool_()] * 2
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found, kinds)],
                                         [*batch.schema.names, *(f.split()[0] for f in _FOLLOWED)])


def _settle(blocks: pd.DataFrame) -> pd.DataFrame:
    """Which case holds for each block of a file, and how many records begin before it and in it."""
    blocks, case, before, settled = blocks.sort_values("block"), 0, 0, []
    for b in blocks.to_dict("records"):
        settled.append((b["file"], b["block"], case, before, b[f"records_{case}"], bool(blocks["ends_in_cr"].iloc[0])))
        before += b[f"records_{case}"]
        case = int(b[f"open_{case}"])
    return pd.DataFrame(settled, columns=["file", "block", "case", "before_in_file", "records", "crlf"])


def numbered_records(spark: SparkSession, layouts: list[list[str]], out_dir: str) -> DataFrame:
    """The records of CSV files with a header: record_no (the position over all files in path order), layout and text.

    layout is the place in layouts of the list that holds the record's file.
    Lines end in \\n, or in \\r\\n, which is read as \\n also within values.  The lines and blocks are kept as tables in out_dir.
    """
    lines = None
    for layout, files in enumerate(layouts):
        read = spark.read.text(files, lineSep="\n").select(
            F.lit(layout).alias("layout"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"), F.col("value").alias("text"))
        lines = read if lines is None else lines.unionByName(read)
    schema = ", ".join(["layout int, file string, block long, place long, text string", *_FOLLOWED])
    lines = S.write_parquet(lines.mapInArrow(_follow, schema), f"{out_dir}/lines")

    ends = [F.coalesce(F.max(f"record_{case}"), F.lit(0)).alias(f"records_{case}") for case in (0, 1)]
    ends += [F.max_by(f"open_{case}", "place").alias(f"open_{case}") for case in (0, 1)]
    blocks = lines.groupBy("file", "block").agg(*ends, F.min_by(F.endswith("text", F.lit("\r")), "place").alias("ends_in_cr"))
    blocks = blocks.groupBy("file").applyInPandas(
        _settle, "file string, block long, case int, before_in_file long, records long, crlf boolean")
    # Every file has a header, which is no record.
    in_order = Window.orderBy("file", "block")
    before = F.coalesce(F.sum("records").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.withColumn("before", before - F.dense_rank().over(Window.orderBy("file")))
    blocks = S.write_parquet(blocks, f"{out_dir}/blocks")

    def holds(name: str) -> Column:
        return F.when(F.col("case") == 0, F.col(f"{name}_0")).otherwise(F.col(f"{name}_1"))

    text = F.when(F.col("crlf"), F.regexp_replace("text", r"\r\z", "")).otherwise(F.col("text"))
    lines = (lines.join(bounded_broadcast(blocks), ["file", "block"])
             .where(holds("record") + F.col("before_in_file") > 1)
             .select((F.col("before") + holds("record")).alias("record_no"), "layout", "block", "place", text.alias("text"),
                     holds("whole").alias("whole")))
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "text")))
    joined = (lines.where(~F.col("whole")).groupBy("record_no", "layout")
              .agg(F.array_join(F.transform(parts, lambda line: line["text"]), "\n").alias("text")))
    return lines.where("whole").select(*joined.columns).unionByName(joined)
