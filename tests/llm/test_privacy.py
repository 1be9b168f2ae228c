"""Personal data in invented texts.  All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm import privacy
from tessera.llm.privacy import PATTERNS, document_personal_data, find_entities, find_personal_data, sanitise

KINDS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    """The matches of the plain patterns, checked one by one."""
    out = []
    for kind, pattern in KINDS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", m[0])
            if {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def spans_of(frame):
    frame = frame.select("i", *(F.transform(F.filter(k, lambda s: s.base), lambda s: F.struct(s.start, s.end)).alias(k) for k in PATTERNS))
    return {r.i: [(k, *s) for k in PATTERNS for s in r[k]] for r in frame.collect()}


def test_base_spans_are_those_of_the_plain_patterns(spark):
    rng = random.Random(7)
    parts = ["a.b@c.de", "x@y", "@", ".", "-", " ", "é🙂", "1.2.3.4", "300.1.1.1", "001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (578) 555-6437", "+44 20 7946 0958", "+1", "12345", "_", "a@b.c.d-e", "%", "\n", "word", "0", "("]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(1500)]
    texts += ["a" * 60_000, "1" * 60_000, "1 " * 30_000, "a.b@c.de " * 3000, "é +44 20 7946 0958\n" * 700]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(8)
    got = spans_of(find_entities(frame))
    for i, text in enumerate(texts):
        assert got[i] == plain(text), text[:200]


@pytest.fixture(scope="module")
def corpus():
    """A name that stands beside one address in different texts, among other texts."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    texts = [f"{word()} {word()} the Zorbatron writes from zorb@example.org the {word()} {word()}" for _ in range(6)]
    return [*texts, "Only zorbatron here", *(f"the {word()} {word()} has {word()}" for _ in range(300))]


def test_terms_that_give_an_entity_away(spark, corpus):
    found = find_personal_data(spark.createDataFrame(list(enumerate(corpus)), "i int, text string"))
    rows = {r.i: [s.value.lower() for s in (*r.terms, *r.removed)] for r in found.collect()}
    assert "zorbatron" in rows[0] and rows[6] == ["zorbatron"] and not any(rows[i] for i in range(7, 307))
    assert "the" not in rows[0]


def test_no_filter_searches_the_texts_again(spark, corpus, monkeypatch):
    plans, store = {}, privacy.store

    def stored(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        return store(df, label)

    monkeypatch.setattr(privacy, "store", stored)
    texts = [*corpus, None, "", "...", corpus[0]]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "i int, text string"))
    for label in ("named", "together"):
        assert not [line for line in plans[label] if line.lstrip(" :+-").startswith("Filter") and "regexp" in line]
    rows = {r.i: r for r in found.collect()}
    assert len(rows) == len(texts) and rows[len(texts) - 1][1:] == rows[0][1:] and rows[len(corpus)].text == ""


def test_terms_far_from_the_entity(spark):
    rng = random.Random(2)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    # Made-up names: Quorvane leads to one address from anywhere in a text; Blimthorpe is in edited copies of one text only.
    texts = [f"{words(9)} Quorvane {words(rng.randrange(5, 50))} write to lead@example.org {words(9)}" for _ in range(5)]
    copied = words(30)
    texts += [f"Blimthorpe {copied} {words(9)} desk@example.org {words(9)}" for _ in range(5)]
    texts += [*texts[:1] * 20, *(f"write to {words(12)}" for _ in range(300))]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(4)).collect()
    terms = {r.i: {s.value for s in (*r.terms, *r.removed)} for r in found}
    assert all(terms[i] == {"Quorvane"} for i in (*range(5), *range(10, 30))) and not any(terms[i] for i in (*range(5, 10), *range(30, 330)))


def test_columns_with_clashing_names(spark):
    names = ["cut", "blocks", "Email", "terms", "mark", "row", "_row", "value", "spans", "known"]
    frame = spark.createDataFrame([(1, "write to a.b@c.de", *names)], ["i", "text", *names])
    assert [tuple(r) for r in sanitise(frame).collect()] == [(1, "write to [email]", *names)]
    assert sanitise(frame).columns == frame.columns and sanitise(frame.limit(0)).count() == 0
    found = find_personal_data(frame).first()
    assert found.cut == "cut" and found.email[0].value == "a.b@c.de" and found.terms == []


def test_sanitised_texts(spark, corpus):
    extra = [None, "", "+1 (578) 555-6437 4111111111111111 end", "card 4111 1111 1111 1111, ip 10.0.0.1."]
    rows = [(i, t, 5, "k") for i, t in enumerate(corpus + extra)]
    got = {r.i: r for r in sanitise(spark.createDataFrame(rows, "i int, text string, n_chars long, kind string")).collect()}
    n = len(corpus)
    assert "zorb" not in got[0].text.lower() and "[email]" in got[0].text and got[0].n_chars == len(got[0].text)
    assert got[10] == (10, corpus[10], 5, "k") and got[n].text is None and got[n + 1].text == ""
    assert got[n + 2].text == "[phone] [card] end" and got[n + 3].text == "card [card], ip [ip]."


def test_every_card_number_in_a_row_is_taken_out(spark):
    texts = ["4111111111111112 4111111111111111 end", "5500000000000004-4111111111111111 end",
             "no 1234 4111 1111 1111 1111 5500-0000-0000-0004 end", "7 3782 822463 10005 12345 end", "1234 5678 1234 5678 12 34"]
    frame = spark.createDataFrame([*enumerate(texts)], "i int, text string")
    found = {r.i: [(s.value, s.base) for s in r.card] for r in find_entities(frame).collect()}
    numbers = [["4111111111111111"], ["5500000000000004", "4111111111111111"], ["4111 1111 1111 1111", "5500-0000-0000-0004"], ["3782 822463 10005"], []]
    assert all((n, False) in found[i] for i, those in enumerate(numbers) for n in those) and not found[4]
    left = {r.i: r.text for r in sanitise(frame).collect()}
    assert left[0] == "4111111111111112 [card] end" and left[1] == "[card]-[card] end" and "1111" not in left[2] and "0004" not in left[2]


def test_digest_of_a_folder(spark, tmp_path):
    texts = ["mail a.b@c.de or 10.0.0.1", None, "none"]
    spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert rows[0][1:5] == (1, 1, 0, 0) and rows[0].spans == "email:5:13,ip:17:25" == rows[None].spans
    assert rows[0].base_sha256 == hashlib.sha256(b"email:5:13,ip:17:25").hexdigest() and rows[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_only_wanted_terms_are_counted(spark, tmp_path, monkeypatch):
    texts = ["Red fox", "red hen", "red hen", "RED red owl", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("mark", F.xxhash64("text"))
    spark.createDataFrame([("red",), ("hen",), ("red",), ("cow",)], "term string").write.parquet(str(tmp_path / "wanted"))
    wanted = spark.read.parquet(str(tmp_path / "wanted"))
    assert {tuple(r) for r in privacy._text_counts(found, wanted).collect()} == {("red", 3.0), ("hen", 1.0)}
    # Too many to be sent to the texts: all terms are counted.
    monkeypatch.setattr(privacy, "BROADCAST_ROWS", 3)
    assert {tuple(r) for r in privacy._text_counts(found, wanted).collect()} == {("red", 3.0), ("hen", 1.0), ("fox", 1.0), ("owl", 1.0)}
