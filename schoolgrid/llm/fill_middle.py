"""Fill-in-the-middle training texts: documents cut in three at line ends, with the middle moved to the end.

One match of the whole text as a repeated unit keeps every repetition, so the
ends of its group are all places where a document may be cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolgrid.llm.texts import quoted, slices

# A line with its end, or the rest of the text.  Nothing is tried twice, so a long text takes linear time.
UNITS = regex.compile(r"([^\n]*+\n|[^\n]++)*+")
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")

FIELDS = [("n", T.LongType()), ("form", T.StringType()), ("prefix_chars", T.LongType()), ("middle_chars", T.LongType()),
          ("output", T.StringType())]


def rearrange(text: str, draws: list[int], percent: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, length of prefix and middle, and the new text, by four random numbers."""
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    if not text or any(m in text for m in MARKS) or draws[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = ([0, *ends][k] for k in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """Rearrange documents for fill-in-the-middle training; one row per input row.

    Columns: doc_id; n, the units of the text; form: psm (prefix, suffix,
    middle), spm (suffix, prefix, middle) or plain; prefix_chars and
    middle_chars, null for plain; and output, the text with its marks.  percent
    of the documents are cut, suffix_first percent of these into form spm.

    Cuts and form follow from the seed and doc_id alone, so repeated rows and
    repeated runs give the same result; a null doc_id counts as an empty one.
    Null and empty texts stay plain and empty, and texts that hold one of the
    marks stay as they are.  Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for name, t in zip(part["name"].to_pylist(), part["text"].to_pylist()):
                    digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
                    rows.append(rearrange(t, [int(digest[k:k + 8], 16) for k in range(0, 32, 8)], percent, suffix_first))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, zip(*rows), kinds)], names=schema.names)

    columns = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.coalesce(F.col(quoted(doc_id)).cast("string"), F.lit("")).alias("name"),
                          F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    schema = T.StructType([columns.schema["doc_id"], *(T.StructField(n, t) for n, t in FIELDS)])
    return columns.mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged text and its form."""
    part = F.split(output, "|".join(MARKS), -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
             .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
