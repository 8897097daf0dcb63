"""Exact, near, passage and embedding duplicates against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_pipeline import dissimilar_documents
from sqlpipes.llm.components import components
from sqlpipes.llm.embeddings import near_vectors
from sqlpipes.llm.exact import exact_groups
from sqlpipes.llm.minhash import near_groups, table_side
from tests.llm.conftest import sentence


def smallest_reachable(ids, links) -> dict[int, int]:
    root = {i: i for i in ids}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 400)] + [(7000, 7000)]
    links += [(draw.randrange(500, 900), draw.randrange(500, 900)) for _ in range(250)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({i for p in links for i in p}, links)
    assert found == {i: c for i, c in want.items() if i != 7000}


@pytest.mark.parametrize("block", [5, 4096])
def test_exact_groups(odd_docs, no_docs, odd_texts, block):
    same = defaultdict(list)
    for i, t in odd_texts.items():
        same[t or ""].append(i)
    for r in exact_groups(odd_docs, block=block).collect():
        group = same[odd_texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
    assert exact_groups(no_docs).count() == 0


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_groups(spark, odd_docs, no_docs, odd_texts, sf_dir):
    tables = [(odd_docs, odd_texts)]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tables.append((docs, {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}))
    for table, texts in tables:
        sets = {i: shingles(t) for i, t in texts.items()}
        holders, links = defaultdict(list), []
        for i, own in sets.items():
            for j, common in Counter(j for s in own for j in holders[s]).items():
                if 100 * common >= 85 * (len(own) + len(sets[j]) - common):
                    links.append((i, j))
            for s in own:
                holders[s].append(i)
        want = smallest_reachable(sets, links)
        rows = near_groups(table).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), want[i]) for i, s in sets.items()}
        assert len(rows) == len(texts) and all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_groups(no_docs).count() == 0


def test_training_data_keeps_one_of_documents_similar_by_four_fifths(spark):
    """Four words changed far apart leave 176 of 216 shingles in common (0.81), six 166 of 226 (0.73)."""
    rows = []
    for i, changed in enumerate([0, 4, 0, 6]):
        words = sentence(20 + i // 2, 200).split()
        for k in range(changed):
            words[20 + 25 * k] = f"new{k}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in dissimilar_documents(spark, docs, "").collect()} == {0, 2, 3}
    assert {r.doc_id for r in near_groups(docs).where("kept").collect()} == {0, 1, 2, 3}
    assert [table_side(p) for p in (80, 85)] == [11, 8]


def test_near_groups_of_many_copies(spark):
    """More variants of one text than a tile holds, each with up to two words changed."""
    base, draw, rows = sentence(11, 220).split(), random.Random(4), []
    for i in range(300):
        words = list(base)
        for _ in range(i % 3):
            words[draw.randrange(len(words))] = f"new{i}"
        rows.append((i, " ".join(words)))
    found = near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_near_vectors(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + draw.normal(size=16) * 0.12 * (i % 4)).tolist(), i % 2) for i in range(600)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(5)]
    nan, inf = float("nan"), float("inf")
    rows += [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [nan] * 16, 0), (2003, [inf] + [1.0] * 15, 0), (2004, rows[0][1], None), (2005, [], 0), (2006, [1.0, 2.0], 0), (2007, [None] + [1.0] * 15, 0)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    good = [r for r in rows if r[0] < 2000]
    ids, labels, vectors = np.array([r[0] for r in good]), np.array([r[2] for r in good]), np.array([r[1] for r in good])
    norms = np.linalg.norm(vectors, axis=1)
    near = ((vectors @ vectors.T) / norms[:, None] / norms >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    want = smallest_reachable([r[0] for r in rows], [(int(ids[a]), int(ids[b])) for a, b in zip(*np.nonzero(near))])
    counts = dict(zip(ids.tolist(), near.sum(axis=1).tolist()))
    assert near.sum() > 1000
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (counts.get(i, 0), c) for i, c in want.items()}
