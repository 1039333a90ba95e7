"""Held-out accuracy of the language model, and texts without a language."""

from __future__ import annotations

import math
import random
from collections import Counter

from eventflow.llm.language import BUCKETS, identify_languages

# Made-up vocabularies, one per language.
SYLLABLES = {"de": ["der", "ung", "sch", "ein", "keit", "über"], "fr": ["eau", "les", "tion", "é", "qu", "oi"],
             "en": ["the", "ing", "th", "wh", "ed", "sh"]}


def made_up(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 40)))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, lang), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=600))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(9000, None, "de"), (9001, "", None), (9002, "12 34 !", "en"), (9003, "é", None),
                                 (9004, "the thing " * 50_000, None)], frame.schema)
    model_rows = frame.where("doc_id % 4 <> 2").union(odd.where("doc_id = 9000"))
    got = {r.doc_id: r for r in identify_languages(spark, frame.union(odd), model_rows).collect()}
    held_out = [(got[i].lang_pred, lang) for i, _, lang in rows if i % 4 == 2]
    assert sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
    assert [got[i].lang_pred for i in (9000, 9001, 9002, 9004)] == ["und", "und", "und", "en"]
    assert got[9003].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_order_of_characters_tells_languages_apart(spark):
    # Made-up languages of the same three characters, which differ in their last byte only.
    texts = {"forth": "一丁七" * 20, "back": "一七丁" * 20}
    rows = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(texts.items())],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score > 0.99) for r in identify_languages(spark, rows, rows).collect()}
    assert got == {0: ("forth", True), 1: ("back", True)}


def test_nothing_labelled(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    some = spark.createDataFrame([(1, "abc", None)], none.schema)
    assert identify_languages(spark, none, none).count() == 0
    assert identify_languages(spark, some, none).first().lang_pred == "und"


def test_numbers_in_signs_are_no_letters(spark):
    rows = spark.createDataFrame([(1, "the thing and", "en"), (2, "½ ²", None), (3, "①", None), (4, "Ⅷ_", None), (5, "1e", None)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(spark, rows, rows).collect()}
    assert got == {1: "en", 2: "und", 3: "und", 4: "und", 5: "en"}


def plain_buckets(text):
    """The hashed trigrams of one text, a character at a time."""
    fold = lambda c: " " if c <= " " or "0" <= c <= "9" else c.lower() if c < "\x7f" else c
    points = [ord(fold(c)) for c in f"  {text}  "]
    return [((a << 42 | b << 21 | c) * 0x9E3779B97F4A7C15 % 2 ** 64) >> 51 for a, b, c in zip(points, points[1:], points[2:])]


def test_equals_plain_naive_bayes(spark):
    rng = random.Random(5)
    rows = [(i, made_up(rng, lang)[:rng.randrange(1, 60)], lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=90))]
    counts = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang in rows[:60]:
        counts[lang].update(plain_buckets(text))

    def best(text):
        chance = {lang: sum(math.log((seen[b] + 0.5) / (seen.total() + 0.5 * BUCKETS)) for b in plain_buckets(text))
                  for lang, seen in counts.items()}
        first, second = sorted(chance.values(), reverse=True)[:2]
        return max(chance, key=chance.get) if first - second > 1e-3 else None  # too close to tell in single precision

    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(spark, frame, frame.where("doc_id < 60")).collect()}
    want = {i: best(text) for i, text, _ in rows if any(map(str.isalpha, text))}
    assert {i: got[i] for i, lang in want.items() if lang} == {i: lang for i, lang in want.items() if lang}


def test_scores_do_not_depend_on_neighbours(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the", "en"), ("eau", "fr"), ("th", None), ("é", None), ("", None)])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    score = lambda docs: {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(spark, docs, frame).collect()}
    assert score(frame.coalesce(1)) == score(frame.orderBy(frame.doc_id.desc()).coalesce(1))
