import itertools
import re
import time
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, document, no_documents, odd_documents, odd_rows, words
from vellum.llm.chat_format import END, START, fit_roles, format_transcripts, look_of, marked_role, marker_chances, parse_transcript
from vellum.llm.decontamination import LEAST_OVERLAP, LEAST_SCORE, PASSAGE, build_index, drop_leaks, find_leaks, leaked_items
from vellum.llm.quality_rules import MEASURED, judge_quality, measure, sketch_place, sketch_value, thresholds
from vellum.llm.words import map_texts

ITEMS = "item_id long, text string"


def plain_measures(text):
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    runs = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
    often = Counter(runs)
    covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]


def test_measures_match_a_plain_loop():
    texts = [r[1] for r in odd_rows()] + ["a b c d e f a b c d e\n\n\na\na", "x x x x x x x", "a|b # <c> d\na|b # <c> d", "q w e r t q w e r", "q w e r t\n"]
    assert list(map(list, zip(*measure(pa.array(texts, pa.string()))))) == [plain_measures(t) for t in texts]


def test_thresholds_adapt_to_the_source(spark):
    """Dollar signs are normal in one source and junk in another."""
    marked = lambda i: " ".join(f"${w}" for w in words(i, 50).split())
    rows = [document(i, marked(i), "en", "prices") for i in range(150)]
    rows += [document(1000 + i, marked(i) if i % 30 == 0 else words(i, 50), "en", "prose") for i in range(150)]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(kept[i] for i in range(150))
    assert [i for i in range(150) if not kept[1000 + i]] == [0, 30, 60, 90, 120]


def test_a_small_source_keeps_its_usual_texts(spark):
    """What a source keeps hardly depends on how many documents it has; a single odd document proves nothing."""
    marked = lambda i: " ".join(f"${w}" for w in words(i, 50).split())
    sizes = {"one": 1, "few": 20, "some": 60, "most": 99, "many": 100}
    rows = [document(i, marked(i), "en", source) for source, n in sizes.items() for i in range(n)]
    rows += [document(1000 + i, words(i, 50), "en", "prose") for i in range(1200)]
    kept = judge_quality(spark.createDataFrame(rows, SCHEMA).withColumn("doc_id", F.col("source"))).filter("kept").groupBy("doc_id").count()
    assert {r.doc_id: r["count"] for r in kept.collect()} == {"few": 20, "some": 60, "most": 99, "many": 100, "prose": 1200}


def test_thresholds_do_not_depend_on_partitions(spark):
    rows = [document(i, words(i, 10 + i % 90) + " $" * (i % 7) + "\nx" * (i % 3), ["en", "de", None][i % 3], f"s{i % 5}") for i in range(3000)]
    measured = map_texts(spark.createDataFrame(rows, SCHEMA), ["doc_id", "lang", "source"], measure, MEASURED)
    found = [sorted(map(repr, thresholds(measured.repartition(n)).collect())) for n in (1, 3, 16)]
    assert found[0] == found[1] == found[2] and len(found[0]) == 15


def test_sketched_quartiles_are_close(spark):
    values = [0.0] * 10 + [1.001**k / 50 for k in range(4000)]
    places = spark.createDataFrame([(v,) for v in values], "v double").select(sketch_value(sketch_place(F.col("v"))).alias("found"), "v").collect()
    assert all(r.found == r.v == 0 or abs(r.found / r.v - 1) <= 0.0101 for r in places)


def test_rules_on_odd_rows(spark):
    rows = judge_quality(odd_documents(spark)).collect()
    assert len(rows) == len(odd_rows()) and all(r.base_failed and not r.kept for r in rows if r.doc_id in (1, 2, 3, 4))
    assert judge_quality(no_documents(spark)).count() == 0


def test_every_benchmark_passage_is_found(spark):
    items = [(i, words(3000 + i, 8 + 3 * i)) for i in range(60)] + [(60, "Which colour is the sky over Lunar City?\nGreen"), (61, None), (62, " "), (None, "x y z")]
    docs = [document(i, f"{words(900 + i, 37 * i)} {text.upper()}, {words(800 + i, 200)}") for i, text in items[:61]]
    docs += [document(1000 + i, words(2000 + i, 300)) for i in range(60)] + odd_rows()[:6]
    docs, benchmark = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, ITEMS)
    found = leaked_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found if r.doc_id < 1000) == [*((i, i) for i in range(61))]
    assert not [r for r in found if r.doc_id >= 1000]
    left = drop_leaks(docs, benchmark)
    assert left.columns == docs.columns and left.filter("doc_id >= 1000").count() == 60


def test_a_piece_of_a_long_item_is_found(spark):
    item = words(1, 280).split()
    items = [(1, " ".join(item[:270]) + "\n" + " ".join(item[270:])), (2, words(2, 67))]
    quote = lambda start, n: f"{words(3, 90)} {' '.join(item[start : start + n])} {words(4, 90)}"
    tail = " ".join(items[1][1].split()[64:])
    docs = [document(k, quote(30 * k, 128)) for k in range(5)] + [document(10, quote(3, 20)), document(11, f"{words(5, 90)} {tail}")]
    found = leaked_items(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, 1) for k in range(5)]


def test_search_finds_what_scoring_every_passage_finds():
    """Texts hold between none and all of an item's words, so scores lie on both sides of the threshold."""
    items = [words(i, 20 + 7 * (i % 15)) for i in range(40)]
    index = build_index(list(range(40)), items)
    quote = lambda i, share: items[i].split()[: int(share * len(items[i].split()))]
    texts = [f"{words(100 + i, 13 * i)} {' '.join(quote(i, k / 10))} {words(200 + i, 90)}" for i in range(40) for k in range(0, 11, 2)]
    number = {term: t for t, term in enumerate(index.terms.to_pylist())}
    want, near = set(), 0
    for d, text in enumerate(texts):
        found = text.split()
        own = {tuple(found[k : k + 3]) for k in range(len(found) - 2)}
        for start in range(0, len(found), PASSAGE // 2):
            present = {number.get(word) for word in found[start : start + PASSAGE]}
            for piece, weights in index.weights.items():
                score = sum(w for t, w in weights.items() if t in present)
                near += 0.3 < score < LEAST_SCORE
                item = items[index.item_of[piece]].split()
                # A piece of a long item may be held alone.
                wholes = [item] + ([] if len(item) <= PASSAGE // 2 else [item[p : p + PASSAGE // 2] for p in [min(PASSAGE // 2 * sum(index.item_of[:piece] == index.item_of[piece]), len(item) - PASSAGE // 2)]])
                shares = [sum(run in own for run in runs) / len(runs) for runs in ({tuple(w[k : k + 3]) for k in range(len(w) - 2)} for w in wholes)]
                if score >= LEAST_SCORE and max(shares) >= LEAST_OVERLAP:
                    want.add((d, int(index.item_of[piece])))
    got = {(d, leak["item_id"]) for d, leaks in enumerate(find_leaks(index, pa.array(texts))) for leak in leaks}
    assert got == want and len(want) >= 80 and near > 20


def test_a_benchmark_in_many_indexes(spark):
    items = spark.createDataFrame([(i, words(i, 50)) for i in range(40)], ITEMS)
    docs = spark.createDataFrame([document(i, f"{words(100 + i, 70)} {words(i, 50)}") for i in range(60)], SCHEMA)
    found = leaked_items(docs.filter("doc_id < 60"), items, index_bytes=2000)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(40)]
    assert sorted(r.doc_id for r in drop_leaks(docs, items, index_bytes=4000).collect() if r.doc_id >= 0) == list(range(40, 60))


def test_leaks_of_odd_and_empty_tables(spark):
    nothing = spark.createDataFrame([], ITEMS)
    one = spark.createDataFrame([(1, words(2, 60))], ITEMS)
    assert leaked_items(odd_documents(spark), nothing).count() == 0 and leaked_items(no_documents(spark), one).count() == 0
    assert sorted((r.doc_id or 0) for r in leaked_items(odd_documents(spark), one).collect()) == [0, 7, 8, 8]
    assert drop_leaks(odd_documents(spark), nothing).count() == len(odd_rows())


def test_roles_are_recovered_where_markers_are_missing(spark):
    """The turns and markers are made up for the test."""
    turns = [(c, t, "assistant" if t % 2 else "user", words(9 * c + t, 60) if t % 2 else words(9 * c + t, 5) + "?") for c in range(40) for t in range(6)]
    model = fit_roles(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    texts = [
        (1, "User: what is it?\nAI: a long answer follows\nover two lines\nand why?\n" + words(5, 60)),
        (2, "Note: this is no speaker?\n" + words(6, 60)),
        (3, None),
        (4, ""),
    ]
    rows = {r.conv_id: r for r in format_transcripts(spark.createDataFrame(texts, "conv_id long, text string"), model, ["conv_id"]).collect()}
    assert [t["role"] for t in rows[1].turns][:2] == ["user", "assistant"]
    assert rows[1].turns[0]["text"] == "what is it?" and rows[2].turns[0]["text"].startswith("Note: this")
    assert rows[3].turns == [] and rows[4].chat == ""
    assert rows[2].chat == "".join(f"{START}{t['role']}\n{t['text']}{END}\n" for t in rows[2].turns)


def test_a_turn_of_very_many_lines(spark):
    """The transcript is made up for the test."""
    turns = [(1, 0, "user", "why?"), (1, 1, "assistant", "so\nand\nso"), (2, 0, "user", "who?"), (2, 1, "assistant", "he\nor\nshe")]
    model = fit_roles(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    began = time.monotonic()
    (question, answer) = parse_transcript(model, "User: why?\nAI: so" + "\nand so on" * 80_000)
    assert answer["text"].count("\n") == 80_000 and question["text"] == "why?" and time.monotonic() - began < 20


def test_roles_are_the_likeliest_of_all_ways(spark):
    """Viterbi's path against every sequence of states."""
    turns = [(c, t, ["user", "assistant"][t % 2] if t else "system", words(c + t, 3 + 9 * (t % 2)) + ("?" if t % 2 else "\nyes")) for c in range(9) for t in range(5)]
    model = fit_roles(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    for lines in (["User: a?", "b", "AI: c"], ["hm?", words(1, 40), "Q: x", "y?"], ["System: be kind", "", "what?", "A: no"]):
        shown = [model.looks[:, look_of(line)] + marker_chances(marked_role(line)) for line in lines]
        chance = lambda way: model.first[way[0]] + sum(s[k] for s, k in zip(shown, way)) + sum(model.moves[a, b] for a, b in zip(way, way[1:]))
        best = max(chance(way) for way in itertools.product(range(6), repeat=len(lines)))
        assert abs(chance(model.roles(lines)) - best) < 1e-9
