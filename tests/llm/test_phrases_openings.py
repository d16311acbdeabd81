"""Phrases and shared openings of conversations against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from skumend.llm.openings import shared_openings
from skumend.llm.phrases import collocations

LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_phrases(rows, least, longest, share, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= share * count[p[i : i + k]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], start=1):
            found.append((lang, i, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_a_plain_count(spark, longest):
    rng = np.random.default_rng(5)
    signs = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r", "! "]
    draw = lambda: "".join(w + signs[i] for w, i in zip(rng.choice(list("aBcdeÉ"), 60), rng.integers(0, 9, 60), strict=True))
    rows = [(("en", "de", None)[i % 3], draw()) for i in range(30)]
    rows += [("en", "New York City hall" * 1), ("en", None), (None, ""), ("und", "a b c"), ("en", "x" * 100_000), ("a longer name", "b b b b b")] * 3
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "lang string, text string, n long, shard string")
    found = sorted(tuple(r) for r in collocations(docs, 3, longest, 50, 40).collect())
    assert found == plain_phrases(rows, 3, longest, 50, 40)
    assert collocations(docs.limit(0)).count() == 0


def plain_openings(convs):
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                below[turns[: d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for turns in sorted(members, key=len, reverse=True):
        words = len(re.findall("[^\x20\x09-\x0d]+", turns[-1][1])) if turns else 0
        leaves[turns] = sum(leaves[t] for t in below[turns]) or 1
        saved[turns] = (len(members[turns]) - 1) * words + sum(saved[t] for t in below[turns])
    rows = []
    for turns, held in members.items():
        ends = ",".join(str(c) for c in sorted(held) if len(convs[c]) == len(turns))
        parent = min(members[turns[:-1]]) if turns else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(held), len(turns), parent, len(held), len(below[turns]), leaves[turns], saved[turns], digest))
    return rows


@pytest.mark.parametrize("ids_in_row", [2, 4096])
def test_openings_equal_a_plain_tree(spark, ids_in_row, monkeypatch):
    monkeypatch.setattr("skumend.llm.openings.IDS_IN_ROW", ids_in_row)
    rng = np.random.default_rng(6)
    # Turns made up for the test: few different ones, so that openings are shared, and one conversation in many copies.
    convs = {i: tuple(("user", f"w {w}") for w in rng.integers(0, 3, rng.integers(0, 6))) for i in range(150)}
    convs |= {i: (("user", "same here"), ("", ""), ("assistant", "x y z")) for i in range(200, 320)}
    convs |= {400: (("user", "same here"), ("", "")), 401: (("user", "w 0"),) * 60}
    rows = [(c, i, role or None, text or None, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", "x")], "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = [tuple(r) for r in shared_openings(turns.repartition(5), ids).collect()]
    order = lambda r: (r[1], r[0], r[7])
    assert sorted(found, key=order) == sorted(plain_openings(convs), key=order)
    with_turns = {c: t for c, t in convs.items() if t}
    found = [tuple(r) for r in shared_openings(turns).collect()]
    assert sorted(found, key=order) == sorted(plain_openings(with_turns), key=order)
    assert shared_openings(turns.limit(0)).count() == 0
