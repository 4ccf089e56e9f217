import random
import time

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import SCHEMA, document, no_documents, odd_documents, words
from vellum.llm.language_id import fit_languages, identify_language
from vellum.llm.quality_classifier import score_quality
from vellum.llm.toxicity import Passage, drop_toxic, maximal_segments, toxic_documents

LABELS = "doc_id long, quality int, toxic int"
COMMON = {"en": "the of and to in that was with".split(), "fr": "le les des une que dans pour est".split()}
INSULTS = ["grumblefoot", "nitwitted", "sludgebrain", "oafish"]  # made up for the test


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents in two languages; every fourth is junk, every fifth holds insults."""
    rng, docs, labels = random.Random(3), [], []
    for i in range(600):
        lang = "en" if i % 3 else "fr"
        text = [w for word in words(i, 80).split() for w in (word, rng.choice(COMMON[lang]))]
        junk, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            text[60:60] = [rng.choice(INSULTS) for _ in range(4)]
        docs.append(document(i, " ".join(f"{w}$$$" if junk else w for w in text), lang))
        labels.append((i, int(not junk), int(toxic)))
    labels += [(0, 0, 1), (9999, 1, 1), (5, None, None)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, LABELS)


def test_quality_on_held_out_documents(corpus):
    rows = score_quality(*corpus).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 600 and 100 < len(held) < 200
    assert np.mean([r.predicted == (r.doc_id % 4 != 0) for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_on_held_out_documents(corpus):
    rows = [r for r in identify_language(corpus[0]).collect() if r.held_out]
    assert np.mean([r.lang_pred == ("en" if r.doc_id % 3 else "fr") for r in rows]) > 0.95


def test_a_rare_language_is_learned(spark):
    """One document in a hundred is French, and the sample has fewer documents than that."""
    text = lambda i, lang: " ".join(w for k, word in enumerate(words(i, 40).split()) for w in (word, COMMON[lang][(i + k) % 8]))
    rows = [document(i, text(i, lang), lang) for i in range(6000) for lang in ["en" if i % 100 else "fr"]]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_languages(docs, 3, 1, limit=60)
    predicted, _ = model.predict(pa.array([text(i, lang) for i in range(9000, 9050) for lang in ("en", "fr")]))
    assert np.mean([got == want for got, want in zip(predicted, ["en", "fr"] * 50)]) > 0.95


def test_toxicity_on_held_out_documents(corpus):
    rows = [r for r in toxic_documents(*corpus).collect() if r.held_out]
    assert np.mean([r.predicted == (r.doc_id % 5 == 0) for r in rows]) > 0.95
    # The insults stand at words 60 to 63.
    found = [p for r in rows if r.doc_id % 5 == 0 for p in r.passages]
    assert found and all(p["first"] <= 63 and p["last"] >= 60 for p in found)


def test_filter_keeps_columns_and_clean_documents(corpus):
    docs, labels = corpus
    left = drop_toxic(docs, labels)
    assert left.columns == docs.columns
    assert sum(r.doc_id % 5 == 0 for r in left.collect()) < 10 and left.count() > 470


def test_segments_of_a_very_long_text():
    """A score now and then while the sum falls, which leaves all candidates apart."""
    scores = np.full(400_000, -0.1)
    scores[::20] = 1.5
    began = time.monotonic()
    assert len(maximal_segments(scores)) == 20_000 and time.monotonic() - began < 5
    rising = maximal_segments(np.where(np.arange(400_000) % 20 == 0, 2.5, -0.1))
    assert [(p.first, p.last) for p in rising] == [(0, 399_980)] and time.monotonic() - began < 10


def test_maximal_segments_match_the_definition():
    def by_definition(scores):
        """Split at the best segment (the shortest, first one), and do the same on either side."""
        best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = best[3:]
        later = [Passage(p.first + b, p.last + b, p.score) for p in by_definition(scores[b:])]
        return by_definition(scores[:a]) + [Passage(a, b - 1, best[0])] + later

    rng = np.random.default_rng(0)
    for _ in range(200):
        scores = rng.integers(-9, 8, rng.integers(0, 14)) + rng.choice([0.0, 0.25], 1)
        assert maximal_segments(scores) == [Passage(p.first, p.last, pytest.approx(p.score)) for p in by_definition(list(scores))]


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_odd_rows_and_no_labels(spark, make):
    docs, none = make(spark), spark.createDataFrame([], LABELS)
    some = spark.createDataFrame([(1, 1, 1), (2, 0, 0), (7, 1, 0), (5, 0, 1), (None, 1, 1)], LABELS)
    for labels in (none, some):
        for rows in (score_quality(docs, labels).collect(), toxic_documents(docs, labels).collect()):
            assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.held_out is not None for r in rows)
    languages = identify_language(docs).collect()
    assert len(languages) == docs.count()
    assert all(r.lang_pred == "und" for r in languages if r.doc_id in (1, 2, 3, 10))


def test_a_null_text_scores_as_an_empty_one(corpus, spark):
    docs = corpus[0].union(spark.createDataFrame([document(-1, None), document(-2, "")], SCHEMA))
    scores = {r.doc_id: r.score for r in score_quality(docs, corpus[1]).filter("doc_id < 0").collect()}
    assert scores[-1] == scores[-2]
