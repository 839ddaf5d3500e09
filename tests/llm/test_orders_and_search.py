"""Fill-in-the-middle texts, the audit of filter orders and the exact vector search, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from schoolgrid.llm import filter_audit, queries, vector_search
from schoolgrid.llm.fill_middle import fill_in_middle, restored
from schoolgrid.llm.filter_audit import audit_filters, failed_filters
from schoolgrid.llm.vector_search import exact_top_k


def cut(doc_id, text, percent, suffix_first):
    """Unit count, form and new text, by the definition."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("percent", "suffix_first"), [(100, 50), (40, 0)])
def test_infilling_texts_follow_the_definition_and_can_be_rebuilt(spark, percent, suffix_first):
    draw = random.Random(2)
    texts = [None, "", "\n", "a", "<M>\nb", "<\nS>", "x" * 300_000 + "\n", "line\n" * 50_000,
             *("".join(draw.choices(["é", "\n", "\r", "word ", "<P", "😀"], k=draw.randint(1, 30))) for _ in range(200))]
    rows = [*enumerate(texts), (5, texts[5]), (None, "a\nb\nc")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, output string")
    found = fill_in_middle(docs, percent, suffix_first).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, ((r.doc_id, r.n, r.form, r.output) for r in found))) == sorted(
        str((i, *cut(i, t, percent, suffix_first))) for i, t in rows)
    originals = collections.Counter((i, t or "") for i, t in rows)
    assert collections.Counter((r.doc_id, r.back) for r in found) == originals
    for r in found:
        if r.form == "plain":
            assert r.prefix_chars is None and r.middle_chars is None
        else:
            assert r.output.endswith("<M>" + r.back[r.prefix_chars:r.prefix_chars + r.middle_chars])
    assert fill_in_middle(docs.limit(0)).count() == 0


def fails(text):
    """The first four filters, by their definition."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text))}


@pytest.fixture()
def small_ranges(monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", 3_000)


def test_filter_orders_equal_applying_them_one_by_one(spark, small_ranges):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    base = ["", "short", "é " * 60, "LOUD " * 60, " ".join(words[:60]), " ".join(words[:60]) + " more", "the same long beginning " * 40 + "a",
            "the same long beginning " * 40 + "b", " ".join(words) + " $", " ".join(words[:70]) + "\x85"]
    texts = draw.choices(base, weights=[1, 1, 1, 1, 30, 2, 2, 2, 2, 2], k=200) + [None]
    docs = [(i, t, draw.choice(["s1", "s2", "", None])) for i, t in enumerate(texts)]
    draw.shuffle(docs)
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 200, 2)]
    quality, toxic = {i: q for i, q, _ in labels}, {i: t for i, _, t in labels}

    first = {}
    for i, t, _ in docs:
        first[t or ""] = min(i, first.get(t or "", i))
    judged = collections.defaultdict(list)
    for i, t, source in docs:
        judged[source or ""].append((i, {**fails(t or ""), "E": first[t or ""] < i}))
    want = {}
    for part, rows in judged.items():
        total = collections.Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if r[1][letter]]
                left = [r for r in left if not r[1][letter]]
                total[letter] += len(gone)
                failing = [r for r in rows if r[1][letter]]
                want[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(r[1].values()) == 1 for r in failing),
                                           sum(quality.get(i) == 1 for i, _ in gone), sum(toxic.get(i) == 1 for i, _ in gone)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])

    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, failed int").repartition(5)
    failed = failed_filters(table)
    found = audit_filters(failed, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == want and len(found) == len(want)
    nothing = failed_filters(table.limit(0))
    assert audit_filters(nothing, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_repeats_with_missing_and_repeated_ids(spark, small_ranges):
    rows = [(None, "a"), (None, "a"), (4, "a"), (4, "a"), (5, "a"), (None, "b"), (None, "b"), (1, "A" * 200_000), (2, "A" * 200_000)]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, source string").repartition(3)
    found = collections.Counter((r.doc_id, bool(r.failed & filter_audit.REPEATED)) for r in failed_filters(docs).collect())
    assert found == {(None, True): 2, (4, False): 2, (5, True): 1, (None, False): 2, (1, False): 1, (2, True): 1}


@pytest.mark.parametrize("large", [1, 900])
def test_top_products_equal_brute_force(spark, large, monkeypatch):
    monkeypatch.setattr(vector_search, "PART_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERIES", 20)
    random_ = np.random.default_rng(8)
    vectors = (large * random_.standard_normal((600, 12))).round(3).tolist()
    vectors += [vectors[20]] * 40 + [[0.0] * 12] * 30 + [[1.0] + [0.0] * 11] * 3
    rows = [(i, v) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [float("nan")] * 12), (1040, [None] * 12), (1060, [float("inf")] + [0.0] * 11), (None, vectors[1]),
           (1080, [1.0, 2.0]), (1081, [1.0, 1.0]), (1100, [1.0, 2.0, 3.0]), rows[40], rows[41]]
    table = spark.createDataFrame([(i, v, "clash") for i, v in [*rows, *odd]], "vec_id long, embedding array<double>, score string")
    found = collections.defaultdict(list)
    for r in exact_top_k(table.repartition(4), F.col("vec_id") % 20 == 0, 7).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    whole = np.floor(64 * np.array(vectors)).astype(np.int64)
    want = {}
    for q in range(0, len(vectors), 20):
        order = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:7]
        want[q] = [(k, i, -s) for k, (s, i) in enumerate(order, 1)]
    want[1080] = [(1, 1081, 64 * 64 * 3)]
    assert {q: sorted(f) for q, f in found.items()} == want
    assert exact_top_k(table.limit(0), F.lit(True)).count() == 0
    assert exact_top_k(table, F.lit(False)).count() == 0


def test_queries_over_whole_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        texts = [hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect()]
        assert sorted(r.restored_sha256 for r in queries.cut_for_infilling(spark, folder).collect()) == sorted(texts)
        report = queries.compare_filter_orders(spark, folder).where("filter_order = 'ABCDE'").collect()
        assert sum(r.removed + (r.kept if r.step == 5 else 0) for r in report) == len(texts)
        assert queries.search_vectors(spark, folder).where("score IS NULL OR vec_id = query_id").count() == 0
