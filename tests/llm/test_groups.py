"""Operators that compare rows with each other: copies, near copies, links, urls and chats, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from schoolgrid.llm import chat
from schoolgrid.llm import simhash as simhash_groups
from schoolgrid.llm.crowds import in_parts
from schoolgrid.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from schoolgrid.llm.simhash import drop_near_duplicates, near_duplicates
from schoolgrid.llm.url_filter import judge_urls
from schoolgrid.llm.vectors import near_duplicate_vectors


def groups_of(nodes, linked):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_every_pair_of_a_crowded_key_meets_once(spark):
    rows = spark.range(50).select((F.col("id") % 4 == 0).cast("int").alias("key"), "id")
    seen = collections.Counter()
    placed = collections.defaultdict(list)
    for r in in_parts(rows, ["key"], "id", 7).collect():
        placed[r.key, r.place].append(r)
    for block in placed.values():
        seen.update((a.id, b.id) for a in block if a.own for b in block if b.other)
    assert seen == collections.Counter((a, b) for a in range(50) for b in range(50) if (a % 4 == 0) == (b % 4 == 0))


@pytest.mark.parametrize("crowd_rows, agree", [(4_096, 0), (3, 1), (0.01, 2)])
def test_similar_fingerprints_meet_however_anchors_are_divided(spark, monkeypatch, crowd_rows, agree):
    monkeypatch.setattr(simhash_groups, "CROWD_ROWS", crowd_rows)
    draw = random.Random(12)
    prints = [draw.getrandbits(64) for _ in range(1_500)]
    for p in prints[:1_000]:
        prints.append(p ^ sum(1 << b for b in draw.sample(range(64), draw.choice([1, 3, 4, 4, 4, 5]))))
    assert simhash_groups.parts_to_agree(len(prints)) == agree
    rows = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "node long, fingerprint long")
    array = np.array(prints, np.uint64)
    near = np.argwhere(np.triu(np.bitwise_count(array[:, None] ^ array) <= 4, 1)).tolist()
    found = [(r.a, r.b) for r in simhash_groups.similar_fingerprints(rows).collect()]
    assert len(near) > 700 and groups_of(range(len(prints)), found) == groups_of(range(len(prints)), near)


def test_anchors_hold_few_fingerprints_of_very_many():
    for n in (10 ** 6, 10 ** 8, 10 ** 10):
        assert n * 6 / 4_096 / 2 ** (41 * (k := simhash_groups.parts_to_agree(n)) / (4 + k)) <= simhash_groups.CROWD_ROWS


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up documents with copies that differ in white space, repeated rows, and rows without id or text."""
    texts = [*["the  same\ttext"] * 40, "the same text", "The same text", "", None, "no break", "no break", *(f"own text {i}" for i in range(30))]
    rows = [(i + 3, t, i) for i, t in enumerate(texts)] + [(3, texts[0], 0), (None, "the same text", 1), (None, "nameless", 2), (None, "nameless", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest int")


def test_exact_copies(copies):
    rows = copies.collect()
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    by_text = collections.defaultdict(list)
    for r in rows:
        by_text[plain(r.text)].append(r.doc_id)
    want = {hashlib.sha256(t.encode()).hexdigest(): (min((i for i in ids if i is not None), default=None), len(ids)) for t, ids in by_text.items()}
    found = exact_duplicates(copies).collect()
    assert len(found) == len(rows)
    assert {(r.text_sha256, r.keep_id, r.group_size) for r in found} == {(k, *v) for k, v in want.items()}
    assert collections.Counter(r.text_sha256 for r in found if r.kept) == dict.fromkeys(want, 1)
    kept = drop_exact_duplicates(copies)
    assert kept.columns == copies.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(str(v[0]) for v in want.values())


def simhash(text, width=4):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_brute_force(spark):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(500)]
    base = [draw.choices(words, k=300) for _ in range(6)]
    texts = [None, "", " \n", "One two", "one TWO", "É é", *(" ".join(b) for b in base)]
    for b in base:
        for _ in range(12):
            changed = list(b)
            changed[draw.randrange(300)] = "new"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "One two")], "doc_id long, text string")
    prints = [simhash(t) for t in texts]
    linked = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    root = groups_of(range(len(texts)), linked)
    found = near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{prints[i]:016x}", root[i]) for i in root} | {(None, f"{prints[3]:016x}", None)}
    kept = [r.doc_id for r in drop_near_duplicates(docs.withColumn("dropped_id", F.lit(1)).withColumn("doc", F.lit(2))).collect()]
    assert sorted(kept, key=str) == sorted([*set(root.values()), None], key=str)


def test_similar_vectors_equal_brute_force(spark):
    random_ = np.random.default_rng(4)
    centre = random_.standard_normal((12, 16))
    near = (centre[:, None] + 0.25 * random_.standard_normal((12, 20, 16))).reshape(-1, 16).tolist()
    vectors = [*near, near[0], near[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], near[1]]
    labels = [*(i % 2 for i in range(len(vectors) - 1)), None]
    rows = spark.createDataFrame(list(zip(range(len(vectors)), vectors, labels)), "vec_id long, embedding array<float>, label int")
    full = {i: np.array(v, np.float32).astype(float) for i, v in enumerate(vectors[:len(near) + 2])}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    linked = {(a, b) for a, b in itertools.combinations(full, 2) if labels[a] == labels[b] and cosine(full[a], full[b]) >= 0.93}
    links = collections.Counter(x for p in linked for x in p)
    found = near_duplicate_vectors(rows, 0.93).collect()
    assert len(found) == len(vectors) and len(linked) > 100
    assert all(r.n_links <= links[r.vec_id] for r in found)  # none below the threshold
    assert sum(r.n_links for r in found) >= 0.97 * sum(links.values())
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert all(r.n_links == 0 and r.kept for r in found if r.vec_id not in full)


def test_urls_by_rule_and_by_the_record_of_their_template(spark):
    rules = {"com/": "allow", "b.com/en/": "block", "www.b.com/en/": "allow", "net/bad/": "block"}
    urls = {"http://B.com/en/x?q": ("b.com", "/en/x", "b.com/en/", "block"), "https://www.b.com/en/": ("www.b.com", "/en/", "www.b.com/en/", "allow"),
            "x://ab.com/en/": ("ab.com", "/en/", "com/", "allow"), "x://b.com?en/": ("b.com", "", None, "allow"), "b.com/en/": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "http://É.org/A#b": ("É.org", "/A", None, "allow")}
    rows = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://s.net/bad/{i}") for i in range(30)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(found) == len(rows)
    for i, want in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == want


def cheapest(roles):
    """Cost of the best repair, by trying every assignment of roles."""
    best = float("inf")
    for states in itertools.product(range(1, 4), repeat=len(roles)):
        steps = [chat._step_cost(a, r, b) for a, r, b in zip((0, *states), roles, states)]
        if None not in steps:
            best = min(best, sum(steps) + chat.END_COST[states[-1] if states else 0])
    return best / chat.UNIT


def test_repairs_are_legal_cheapest_and_independent_of_partitions(spark):
    draw = random.Random(9)
    names = {"user": "user", "assistant": "assistant", "system": "system", None: "", "Human ": "user", "tool": ""}
    rows = [(c, t, draw.choice(list(names)), draw.choice(["hi", None, "<|im_end|>"])) for c in range(40) for t in range(draw.randint(1, 6))]
    rows += [(99, t, draw.choice(list(names)), "made up") for t in range(300)] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in (1, 9):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(chat.repair_chats(turns.repartition(n)).orderBy("seq").collect())
            together = chat.repair_chats(turns.repartition(n)).coalesce(1).orderBy("seq").collect()
            assert [r.rendered for r in together] == [r.rendered for r in results[-1]]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(results[0]) == len(rows)
    assert [r.rendered for r in results[0]] == [r.rendered for r in results[1]]
    by_chat = collections.defaultdict(list)
    for r in results[1]:
        by_chat[r.conv_id].append(r)
    for conversation, part in by_chat.items():
        text = "".join(r.rendered for r in part)
        roles = re.findall(r"<\|im_start\|>(\w+)\n", text)
        assert text.count("<|im_end|>") == len(roles)
        roles = roles[1:] if roles[0] == "system" else roles
        assert roles == ["user", "assistant"] * (len(roles) // 2)
        if len(part) <= 6:
            cost = sum(chat.MERGE * r.merged + chat.INSERT * len(r.inserted) + (0 if names.get(r.role, "") == r.new_role else
                       chat.RELABEL[names.get(r.role, ""), r.new_role]) for r in part)
            assert cost == cheapest([names[r.role] for r in part]), conversation


def test_a_page_without_a_rule_is_blocked_by_the_record_of_its_template(spark):
    urls = [*(f"https://shop.org/item/1{n:02}" for n in range(20)), *(f"https://good.org/page/{n}" for n in range(20)),
            "https://shop.org/item/200", "https://shop.org/about/us", "https://other.org/item/200"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, {"shop.org/item/1": "block", "good.org/": "allow"}).collect()}
    assert [(found[i].rule, found[i].verdict, found[i].template) for i in (40, 41, 42)] == [
        (None, "block", "/item/*"), (None, "allow", None), (None, "allow", None)]


def test_templates_are_told_apart_however_deep_they_are(spark):
    deep = "https://shop.org/a/b/c/d/e"
    urls = [*(f"{deep}/bad/item/{n}" for n in range(20)), *(f"{deep}/good/item/{n}" for n in range(20)),
            f"{deep}/bad/item/x20", f"{deep}/good/item/x20"]
    rules = {"shop.org/a/b/c/d/e/bad/item/1": "block", "shop.org/a/b/c/d/e/good/item/1": "allow"}
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [(found[i].rule, found[i].verdict) for i in (40, 41)] == [(None, "block"), (None, "allow")]
