"""Personal data on made-up texts: known forms against plain regular expressions, and identifiers learned from context."""

from __future__ import annotations

import hashlib
import re

from skumend.llm.jobs import personal_data_in_documents
from skumend.llm.personal_data import KINDS, personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def plain(text: str | None) -> list[tuple[int, str, int]]:
    found = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(FORMS.items()) for m in re.finditer(p, text or "") if holds(k, m.group())]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def spans(row) -> list[tuple[int, str, int]]:
    return [(s["start"], KINDS[s["kind"]], s["end"]) for s in row["spans"]]


def test_known_forms_equal_plain_expressions(spark):
    # Addresses and numbers made up for the test, many of them broken.
    texts = [
        None, "", "no data", "a@b.c_d@e.f g@h i@j@k.l. x@y..z", "é.x+1@mail.example.com, 1.2.3.4.5.6.7.8 256.1.1.1 01.002.0003.255",
        "4111 1111-1111 1111 and 4111 1111 1111 1112, 4111  1111 1111 1111", "+1 (017) 555-0123. +12 345 +1.2.3.4.5.6.7.8.9.0.1",
        "9" * 20_000 + " " + "a" * 20_000 + "@", "\U0001f600 x@y.zz 10.0.0.1 " * 400, "+" * 3000 + "1 555 555 5555",
    ]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, row long")
    found = {r["doc_id"]: [s for s in spans(r) if s[1] != "learned"] for r in personal_data(docs).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_identifiers_are_learned_from_what_stands_before_known_ones(spark):
    # Phone numbers made up for the test; some lack the country code that gives the others away.
    texts = [f"You can reach me by phone: +1 555 010 {i:04d} on weekdays." for i in range(30)]
    texts += [f"Please use my phone: (0{i}7) 555-{i:04d} after noon." for i in range(3)]
    texts += [f"The order number {i}00{i}45 was shipped in 2024 from the +1 555 020 {i:04d} line." for i in range(9)]
    texts += ["Somebody left (017) 555-0001 on my desk.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = {}
    for row in personal_data(docs).collect():
        text = texts[row["doc_id"]]
        learned[row["doc_id"]] = [text[a:b] for a, kind, b in spans(row) if kind == "learned"]
    expected = {30: ["(007) 555-0000"], 31: ["(017) 555-0001"], 32: ["(027) 555-0002"], 42: ["(017) 555-0001"]}
    assert {i: v for i, v in learned.items() if v} == expected


def test_rows_without_or_with_the_same_id_are_kept_apart(spark):
    docs = spark.createDataFrame([(None, "a@b.cc"), (1, "x"), (1, "1.1.1.1"), (1, "1.1.1.1")], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, spans(r)) for r in personal_data(docs).collect())
    assert found == [(0, [(0, "email", 6)]), (1, []), (1, [(0, "ip", 7)]), (1, [(0, "ip", 7)])]
    assert personal_data(docs.limit(0)).count() == 0


def test_known_forms_are_counted_by_kind(spark, scratch):
    # Addresses and numbers made up for the test.
    texts = ["a@b.cc d@e.ff 1.2.3.4", "4111 1111 1111 1111 +1 555 010 0001, +1 555 010 0002", "1.1.1.1 1.1.1.2 1.1.1.3", "none", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for row in personal_data_in_documents(spark, scratch).collect():
        known = plain(texts[row["doc_id"]])
        assert {k: row[f"n_{k}"] for k in FORMS} == {k: sum(kind == k for _, kind, _ in known) for k in FORMS}
        places = ",".join(f"{kind}:{start}:{end}" for start, kind, end in known)
        assert row["base_sha256"] == hashlib.sha256(places.encode()).hexdigest()
