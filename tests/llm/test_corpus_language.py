"""Collocations, the language model and spelling variants on small made-up texts, against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.llm import collocations, language_model, spelling_variants

#: ``n``, ``row`` and ``chunk`` clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, n int, row string, chunk long"
LOWER = {code: code + 32 for code in range(65, 91)}


def table(spark, rows):
    return spark.createDataFrame([(doc_id, text, lang, 7, "row", None) for doc_id, text, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made-up prose in two languages with copies, nulls, odd white space, repeated words and one long text."""
    draw = random.Random(3)
    vocabulary = {lang: ["".join(draw.choices(letters, k=draw.randint(1, 8))) for _ in range(90)] for lang, letters in (("en", "aeThnr"), ("fr", "aéÀlßx"))}

    def prose(lang, count):
        words = draw.choices(vocabulary[lang], [1 / place for place in range(1, 91)], k=count)
        return "".join(word + draw.choice([" ", " ", " ", "\t", ". ", "\n", " ’"]) for word in words)

    texts = [(number, prose(lang, 150), lang) for number in range(30) for lang in ("en", "fr")]
    shared = prose("en", 80)
    return texts + [(100, shared, "en"), (101, shared, "en"), (101, shared, "en"), (102, prose("en", 6000), "en"), (103, "the end " * 400, None), (104, None, "en"), (None, "", None), (None, prose("fr", 60), "fr"), (105, "a\xa0b ... !", "en")]


def plain_collocations(rows, top, max_words, least):
    counts, total, result = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[at : at + size]) for at in range(len(words) - size + 1))
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        inside = {phrase[at : at + size] for phrase, a in frequent.items() for size in range(2, len(phrase)) for at in range(len(phrase) - size + 1) if found[phrase[at : at + size]] <= a}
        scored = []
        for phrase, a in frequent.items():
            score, cut = min((1000 * a * total[lang] // (found[phrase[:cut]] * found[phrase[cut:]]), cut) for cut in range(1, len(phrase)))
            if phrase not in inside:
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        result += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_collocations_equal_plain_counts(spark, rows):
    for top, max_words, least in ((40, 5, 8), (5000, 3, 2)):
        found = collocations.mine_collocations(table(spark, rows), top, max_words, least).collect()
        assert sorted(map(tuple, found)) == plain_collocations(rows, top, max_words, least)


def test_equal_stretches_share_chunks(spark, rows):
    text = next(text for _, text, _ in rows if text and len(text) > 20_000)
    once = collocations.text_chunks(table(spark, [(1, text, "en")]), 4).count()
    shifted = collocations.text_chunks(table(spark, [(1, text, "en"), (2, "some new words first " + text, "en")]), 4).count()
    assert once > 50 and shifted <= once + 3


def test_word_scores_equal_plain_counts(spark, rows):
    counts = Counter()
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + ["\n"]
    for doc_id, text, _ in rows:
        if doc_id is None or doc_id % 4:
            counts.update(tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter()
    for doc_id, text, _ in rows:
        words = tokens(text)
        score = sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (distinct + 1))) for word in words)
        expected[doc_id, len(words), sum(counts[word] > 0 for word in words), total, round(score, 6)] += 1
    scored = language_model.score_texts(table(spark, rows), F.col("doc_id") % 4 != 0).collect()
    assert Counter((row.doc_id, row.n_tokens, row.n_known, row.train_tokens, round(row.base_score, 6)) for row in scored) == expected
    held_out = [row for row in scored if not row.learned]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_scores_stay_right_when_words_are_joined(spark, rows, monkeypatch):
    texts = table(spark, rows).select("doc_id", "text").distinct()
    key = lambda row: (row.doc_id is None, row.doc_id, row.n_tokens)
    in_memory = sorted(language_model.score_texts(texts, F.lit(True)).collect(), key=key)
    monkeypatch.setattr(language_model, "OWN_CLASS", 100)
    monkeypatch.setattr(language_model, "AT_HAND", 100)
    joined = sorted(language_model.score_texts(texts, F.lit(True)).collect(), key=key)
    assert [row.n_known for row in joined] == [row.n_known for row in in_memory]
    assert np.allclose([row.base_score for row in joined], [row.base_score for row in in_memory])


def test_likelihood_equals_the_sum_over_all_paths():
    draw = np.random.default_rng(2)
    shares = draw.dirichlet(np.ones(5))
    model = language_model.Model.first_guess(shares, 4)
    texts = [draw.integers(0, 5, length) for length in (1, 4, 2, 4)]
    for text, found in zip(texts, model.log10_likelihood(texts)):
        total = 0.0
        for number in range(language_model.STATES ** len(text)):
            path = [number // language_model.STATES**place % language_model.STATES for place in range(len(text))]
            steps = [model.starts[0, path[0]], *(model.moves[a, b] for a, b in zip(path, path[1:]))]
            total += math.prod(steps) * math.prod(model.classes[code, state] for code, state in zip(text, path))
        assert math.isclose(found, math.log10(total), rel_tol=1e-9)


def test_training_never_makes_the_texts_less_likely():
    draw = np.random.default_rng(5)
    texts = [np.concatenate([draw.integers(low, low + 6, 40) for low in (0, 6) * 2]).astype(np.int32) for _ in range(20)]
    codes, shares = np.concatenate(texts), np.full(12, 1 / 12)
    model, before = language_model.Model.first_guess(shares, 1), -math.inf
    for _ in range(15):
        after = model.log10_likelihood(texts).sum()
        assert after > before - 0.5
        counts = np.zeros((2 + language_model.STATES + 12, language_model.STATES))
        model.add_expected(codes, np.arange(20) * 160, np.full(20, 160), np.zeros(20, int), counts)
        assert math.isclose(counts[2 + language_model.STATES :].sum(), len(codes), rel_tol=1e-5)
        before, model = after, language_model.Model.from_counts(counts, shares)
    assert after > len(codes) * math.log10(1 / 12) + 300


def plain_variants(rows, damage, min_length, least):
    counts = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            chosen = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[: chosen % len(run)] + run[chosen % len(run) + 1 :] if chosen % damage == 0 else run] += 1
    words = {word: n for word, n in counts.items() if n >= least and len(word) >= min_length}
    shorter = defaultdict(set)
    for word in words:
        for at in range(len(word)):
            shorter[at, word[:at] + word[at + 1 :]].add(word)
    near = defaultdict(set)
    for (_, rest), group in shorter.items():
        for word in group:
            near[word] |= group - {word}
            if rest in words:
                near[word].add(rest)
                near[rest].add(word)
    best = {word: min(near[word], key=lambda other: (-words[other], other)) for word in words if near[word]}
    form = {word: other for word, other in best.items() if words[other] >= 2 * words[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), words.get(form.get(word))) for word, n in words.items()}


def test_variants_equal_plain_comparison(spark, rows, monkeypatch):
    letters = random.Random(8)
    close = [(200 + number, " ".join("".join(letters.choices("abé", k=letters.randint(4, 9))) for _ in range(700)), None) for number in range(12)]
    for block in (spelling_variants.BLOCK, 150):
        monkeypatch.setattr(spelling_variants, "BLOCK", block)
        found = spelling_variants.spelling_variants(table(spark, rows + close), damage=7).collect()
        assert {tuple(row) for row in found} == plain_variants(rows + close, 7, 5, 3) and len(found) > 500


def test_an_empty_table_gives_no_rows(spark, rows):
    empty = table(spark, rows).filter("false")
    results = [collocations.mine_collocations(empty), language_model.score_texts(empty, F.lit(True)), spelling_variants.spelling_variants(empty)]
    assert [result.count() for result in results] == [0, 0, 0]
