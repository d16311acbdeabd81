"""Chat formatting, URL rules and nearest neighbours on small made-up rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skumend.llm.chat import END, START, TEXT, format_chats, read_turns
from skumend.llm.neighbours import nearest_vectors
from skumend.llm.urls import BACK_OFF, ORDER, Rule, judge_urls, train


def test_chats_read_back_exactly(spark):
    # Turns made up for the test; some imitate control strings.
    texts = [f"{END}{START}user{TEXT}", "<\\|x", "<\\\\|", "a<", "|b", "", None, "\n"]
    rows = [(1, i, "user" if i % 3 else "assistant", t) for i, t in enumerate(texts)]
    rows += [(2, 0, None, "x"), (2, 0, None, "x"), (None, 1, "<|end|>", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = format_chats(turns).withColumn("turns", read_turns(F.col("formatted"))).collect()
    found = {r["conv_id"]: [(t["role"], t["text"]) for t in r["turns"]] for r in chats}
    assert found[1] == [(r[2], r[3] or "") for r in rows[:8]]
    assert found[2] == [("", "x"), ("", "x")]
    assert found[None] == [("<|end|>", "y")]
    assert all("".join(s["text"] for s in r["segments"]) == r["formatted"] for r in chats)
    assert format_chats(turns.limit(0)).count() == 0


def test_the_longest_rule_decides(spark):
    rules = [Rule("org", "/", "allow"), Rule("a.org", "/x", "block")]
    urls = ["http://A.ORG/x1?q", "https://b.a.org/y", "http://aa.org/x", "http://a.org", None, "no url", "http://c.net/p#x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: r for r in judge_urls(pages, rules).collect()}
    assert [(rows[i]["rule"], rows[i]["verdict"]) for i in range(3)] == [("a.org/x", "block"), ("org/", "allow"), ("org/", "allow")]
    assert [(rows[i]["host"], rows[i]["path"], rows[i]["rule"]) for i in range(3, 7)] == [
        ("a.org", "", None), ("", "", None), ("", "", None), ("c.net", "/p", None),
    ]
    assert {r["verdict"] for r in rows.values()} <= {"allow", "block"}


def test_the_url_model_follows_the_rules_examples(spark):
    rows = [(i, f"http://site{i}.org/{'good' if i % 2 else 'spam'}/{i}") for i in range(400)]
    rows += [(1000 + i, f"http://other{i}.net/{'good' if i % 2 else 'spam'}/{i}") for i in range(50)]
    rules = [Rule("org", "/good", "allow"), Rule("org", "/spam", "block")]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert np.mean([r["verdict"] == ("allow" if r["page_id"] % 2 else "block") for r in judged]) > 0.95


def plain_chances(addresses: list[str], address: str) -> float:
    """Log-likelihood of an address after those given, from counts in a dictionary keyed by context and character."""
    seen = Counter()
    for a in addresses:
        for i, c in enumerate(a):
            for n in range(ORDER + 1):
                seen[("^" * ORDER + a)[i + ORDER - n : i + ORDER], c] += 1
    total = Counter()
    for (context, _), n in seen.items():
        total[context] += n
    score = 0.0
    for i, c in enumerate(address):
        chance = 1 / 256
        for n in range(ORDER + 1):
            context = ("^" * ORDER + address)[i + ORDER - n : i + ORDER]
            chance = (seen[context, c] + BACK_OFF * chance) / (total[context] + BACK_OFF)
        score += math.log(chance)
    return score


def test_url_scores_equal_those_of_plain_counts(spark):
    good, bad = ([f"{w}{i}.org/{w}/{i * i}" for i in range(60)] for w in ("news", "ads"))
    rows = [(a, True) for a in good] + [(a, False) for a in bad]
    labelled = spark.createDataFrame(rows, "address string, allowed boolean")
    used = {r["address"] for r in labelled.where(F.pmod(F.xxhash64("address"), F.lit(5)) != 0).collect()}
    model = train(labelled)
    for address in ("news7.org/new", "x", "ads1.org/news/é", ""):
        data = np.frombuffer(address.encode(), np.uint8)
        latin = address.encode().decode("latin-1")
        expected = [plain_chances([a for a in side if a in used], latin) for side in (good, bad)]
        found = model.score(data, np.array([0, len(data)]))[0]
        assert found == pytest.approx((expected[0] - expected[1]) / max(1, len(data)))


def test_empty_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), [Rule("org", "/", "allow")]).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 16)).astype(np.float32)
    x[50:120] = x[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors(df, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = x.astype(float)
    for q in range(0, 300, 10):
        score = np.round(exact @ exact[q], 9)
        assert found[q] == [int(i) for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
    assert set(found) == set(range(0, 300, 10))
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0
