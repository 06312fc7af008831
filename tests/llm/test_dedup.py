"""Exact, near-duplicate and embedding groups against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest

from kestrel.llm import embedding_dedup, shingle_join
from kestrel.llm.embedding_dedup import near_duplicate_vectors
from kestrel.llm.exact_dedup import _words, exact_dedup, find_slots, keep_first, perfect_hash
from kestrel.llm.shingle_join import jaccard_components

# Invented texts; the clashing column names are those the operators use inside.
SCHEMA = "doc_id long, text string, id string, digest string, row int, key int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, 1, 2) for i, t in texts], SCHEMA)


def components(ids, linked):
    """Smallest reachable id of each id, by brute force."""
    name = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_perfect_hash_gives_each_digest_its_own_slot_and_finds_no_strangers():
    words = _words([hashlib.sha256(str(i).encode()).digest() for i in range(5000)])
    levels, slots = perfect_hash(words)
    assert sorted(slots) == list(range(5000))
    assert (find_slots(levels, words) == slots).all()
    strangers = _words([hashlib.sha256(f"s{i}".encode()).digest() for i in range(100)])
    at = find_slots(levels, strangers)
    by_slot = words[np.argsort(slots)]
    assert not any((by_slot[s] == w).all() for s, w in zip(at, strangers) if s >= 0)


def test_exact_copies_by_white_space_and_smallest_id(spark):
    texts = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (1, None), (8, ""), (7, "a b"), (4, "x" * 100_000), (4, "x" * 100_000)]
    got = {(r.doc_id, r.text_sha256): r for r in exact_dedup(table(spark, texts), shard_digests=2).collect()}
    norm = {i: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for i, t in texts}
    assert set(got) == set(norm.items())
    for (i, digest), r in got.items():
        group = [j for j, _ in texts if norm[j] == digest]
        assert (r.keep_id, r.group_size) == (min(group), len(group))
    kept = keep_first(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 7]
    assert kept.columns == ["doc_id", "text", "id", "digest", "row", "key"]


def test_empty_tables_give_no_rows(spark):
    empty = table(spark, [])
    assert exact_dedup(empty).count() == keep_first(empty).count() == jaccard_components(empty, 4, 85).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize(("words", "percent", "block"), [(4, 85, None), (5, 80, None), (4, 85, 3000)])
def test_shingle_groups_equal_brute_force(spark, words, percent, block, monkeypatch):
    if block:  # groups are compared in many small blocks
        monkeypatch.setattr(shingle_join.with_partners, "__defaults__", (block,))
        monkeypatch.setattr(shingle_join, "_BLOCK_SHINGLES", block)
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 40, 200]))] for _ in range(12)]
    texts = [None, "", " \t", "one", "ONE", "two words"]
    for _ in range(120):  # copies with a few words changed, some behind a passage that many share
        copy = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join((bases[0] if rng.random() < 0.3 else []) + copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
              if a and b and 100 * len(a & b) >= percent * len(a | b)]
    want = components(range(len(texts)), linked)
    got = jaccard_components(table(spark, list(enumerate(texts))), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_sets_that_overlap_by_just_the_threshold_are_linked(spark):
    rows = []
    for k in range(40):
        word = [f"w{k}x{i}" for i in range(100)]
        rows += [(10 * k, " ".join(word)), (10 * k + 1, " ".join(word[20:])), (10 * k + 2, " ".join(word[:79]))]
        # 80 of 100 shared between sets of equal size
        rows += [(10 * k + 3, " ".join(f"v{w}" for w in word[:90])), (10 * k + 4, " ".join(f"v{w}" for w in word[10:]))]
    found = {r["doc_id"]: r["component_id"] for r in jaccard_components(
        spark.createDataFrame(rows, "doc_id long, text string"), words=1, percent=80).collect()}
    assert found == {i: i - {1: 1, 4: 1}.get(i % 10, 0) for i, _ in rows}


@pytest.mark.parametrize("block", [None, 7])
def test_vector_groups_and_link_counts_equal_brute_force(spark, block, monkeypatch):
    if block:  # leaves and groups are compared in many small blocks
        monkeypatch.setattr(embedding_dedup, "_LEAF_AT_MOST", block)
        monkeypatch.setattr(embedding_dedup, "_BLOCK_VECTORS", 3 * block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 400)] + rng.normal(size=(400, 16)) * rng.choice([0.02, 0.1, 0.25], 400)[:, None]
    x[300:350] = x[7]  # many equal vectors
    x[350:353] = 50 * rng.normal(size=16)  # equal vectors near no other
    rows = [(i, [float(v) for v in row], "c") for i, row in enumerate(x)]
    rows += [(900, None, "c"), (901, [0.0] * 16, "c"), (902, [float("nan")] * 16, "c"), (903, [1.0, None], "c"), (0, rows[0][1], "c")]
    got = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string"), leaf=60).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    want = components(range(400), zip(*(a.tolist() for a in np.nonzero(near))))
    assert len(got) == 404
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903))
    assert [got[i].n_links for i in range(400)] == near.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(400)] == [want[i] for i in range(400)]


def test_vectors_that_all_resemble_each_other_keep_their_links(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(20_000, 128)) / np.sqrt(128)
    x[:1000] = 0.55 * x[1000:2000] + np.sqrt(1 - 0.55 ** 2) * x[:1000]
    x = np.sqrt(0.2) * x
    x[:, 0] += np.sqrt(0.8)  # a mean cosine of 0.8
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = sum(int((unit[i:i + 2000] @ unit.T >= 0.9).sum()) for i in range(0, 20_000, 2000)) - 20_000
    rows = spark.createDataFrame(pd.DataFrame({"vec_id": range(20_000), "embedding": x.tolist()}))
    found = near_duplicate_vectors(rows).agg({"n_links": "sum"}).first()[0]
    assert links > 1000 and 0.98 * links <= found <= links
