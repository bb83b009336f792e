"""Operators on documents, against plain recomputation on small rows made for the tests."""

import collections
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sigmaflow.llm import (components, decontamination, language_id, licence_scan, line_dedup, near_duplicates,
                           sharding, source_mixture, token_files)
from sigmaflow.llm.words import split_words, text_slices

VOCABULARY = [a + b for a in "ba ke li mo nu ra se ti".split() for b in "ba ke li mo nu ra se ti".split()]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(VOCABULARY) for _ in range(n))


def changed(text, seed, times):
    words, r = text.split(), random.Random(seed)
    for _ in range(times):
        words[r.randrange(len(words))] = f"new{r.randrange(999)}"
    return " ".join(words)


ODD = [(901, None), (902, ""), (903, " \t\n "), (904, "One"), (905, "one"), (906, "Ünï çødé, 漢字 words"),
       (907, "a b c"), (907, "a b c"), (908, prose(5, 30_000))]


# -- near duplicates -----------------------------------------------------------

def grouped(rows, width, percent):
    sets = collections.defaultdict(frozenset)
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = frozenset(tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))) if w else frozenset()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_match_all_pairs(make_docs, width):
    rows = list(ODD)
    for k in range(4):  # an original in the middle of the ids, copies with ever more changes
        text = prose(k, 150)
        rows += [(100 * k + j, changed(text, j, abs(j - 10) // 2)) for j in range(20)]
    got = near_duplicates.near_duplicates(make_docs(rows), width).collect()
    want = grouped(rows, width, 80)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_an_empty_table(make_docs):
    assert near_duplicates.near_duplicates(make_docs([])).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(200, 200)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component_id for r in got} == {**{k: 0 for k in range(31)}, **{k: 100 for k in range(100, 140)}}


# -- token files ---------------------------------------------------------------

def test_packed_values_round_trip():
    values = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1] * 7, np.uint32)
    for n in (0, 1, 2, 3, 4, 5, len(values)):
        control, data = token_files.pack(values[:n])
        assert (token_files.unpack(control, data, n) == values[:n]).all()


def test_token_files_hold_each_text_in_order(spark, make_docs, scratch):
    from tokenizers import Tokenizer
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    rows = [*ODD, (3, "It's, a. TEST,.\nof 12,5 <|endoftext|> and \x01 marks"), (2, "don't... stop"), (1, "x,")]
    token_files.write_token_files(make_docs(rows), definition, scratch)
    got = [tuple(r) for r in token_files.token_digests(spark, scratch).orderBy("start").collect()]
    plain, start, want = Tokenizer.from_str(definition), 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


# -- lines ---------------------------------------------------------------------

def test_first_occurrence_of_repeated_lines_stays(make_docs):
    a, b, c, d = "first line", "second line", "third line", "fourth line"
    rows = [(1, "\n".join(["intro", a, b, c, d])), (2, "\n".join([a, "", b, c, d, "own end"])),
            (3, "\n".join([a, b])), (4, "\n".join(["again"] * 6)), (5, None), (6, "")]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(make_docs(rows)).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1]
    assert got[2].text == "own end" and got[2].removed == [0, 1, 2, 3, 4]
    assert got[4].text == "again\nagain\nagain"
    assert (got[5].text, got[5].n_lines, got[6].text) == (None, 0, "")


def test_repeated_lines_go_from_every_group_of_copies(make_docs):
    rows = [(1, "p1\np2\np3"), (2, "x\np1\np2\np3\ny"), (3, "x\np1\np2\np3\ny")]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(make_docs(rows)).collect()}
    assert got == {1: rows[0][1], 2: "x\ny", 3: ""}


def test_repeated_passages_on_one_line_are_removed(make_docs):
    long = prose(3, 60)
    rows = [(1, long), (2, long), (3, f"own start\n{long}\nown end"), (4, f"{prose(4, 20)}. {long}. Own end."),
            (5, f"{prose(5, 60)}  \n\n x")]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(make_docs(rows)).collect()}
    assert (got[1].text, got[2].text, got[2].removed, got[5].text) == (long, "", [0], rows[4][1])
    assert (got[3].text, got[3].removed) == ("own start\nown end", [1])
    assert got[4].text.startswith(prose(4, 20)) and len(got[4].text.split()) < 40 and got[4].n_removed == 0


def without_repeats(rows):
    """Lines of each text that stay, and the numbers of the others, window by window."""
    windows = collections.defaultdict(list)
    for i, text in rows:
        filled = [(k, x.strip(" ")) for k, x in enumerate((text or "").split("\n")) if x.strip(" ")]
        for w in zip(filled, filled[1:], filled[2:]):
            windows[tuple(x for _, x in w)].append((i, w[0][0], w[2][0]))
    gone = collections.defaultdict(set)
    for places in windows.values():
        keep = min(places)
        for i, first, last in places:
            if (i, first, last) != keep:
                gone[i] |= set(range(max(first, keep[2] + 1) if i == keep[0] else first, last + 1))
    return {i: (text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone[i]), sorted(gone[i]))
            for i, text in rows}


@pytest.mark.parametrize("common", [1, 1000])
def test_repeated_lines_match_a_plain_search(make_docs, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON", common)  # with 1 no window is common, with 1000 all are
    r = random.Random(4)
    rows = [(k, "\n".join(r.choice(["a", "b", " c ", "d e", "", "f", "g", "h"]) for _ in range(r.randrange(12))))
            for k in range(150)]
    rows += [(200 + k, rows[7][1]) for k in range(60)] + [(300, None), (301, ""), (302, prose(6, 18_000))]
    got = {x.doc_id: (x.text, x.removed) for x in line_dedup.remove_repeated_lines(make_docs(rows)).collect()}
    assert got == without_repeats(rows)
    assert line_dedup.remove_repeated_lines(make_docs(rows).limit(0)).count() == 0


# -- mixing and sharding ---------------------------------------------------------

def test_mixture_meets_its_targets(make_docs):
    rows = [(k, prose(k, 1 + k % 400), None, [None, "a", "b", "c"][k % 4 if k % 3 else 1]) for k in range(400)]
    docs, pieces = source_mixture.mix_sources(make_docs([*rows, (998, None, None, "a"), (999, "", None, "z")]), block=64)
    taken = {r.doc_id: r.t for r in pieces.groupBy("doc_id").agg(F.sum(F.col("last") - F.col("first")).alias("t")).collect()}
    sizes, target = collections.Counter(), {}
    source = {r[0]: r[3] for r in rows}
    got = docs.collect()
    assert len(got) == 402
    for r in got:
        assert taken.get(r.doc_id, 0) <= 2 * r.size
        sizes[r.source_size] += 0
        if r.doc_id in source:
            target[source[r.doc_id]] = (r.target, r.source_size)
    for name, (want, size) in target.items():
        assert abs(sum(t for i, t in taken.items() if source[i] == name) - want) < 1 and want <= 2 * size
    assert sum(t for t, _ in target.values()) == pytest.approx(1.5 * sum(s for _, s in target.values()))


def test_repeated_rows_do_not_multiply(spark, make_docs):
    rows = [(k, prose(k, 60), None, "a") for k in range(20)]
    twice = make_docs([*rows, rows[3], rows[3], (4, prose(99, 60), None, "a")])
    once = corpus_pipeline.distinct(spark, twice, "")
    assert sorted((r.doc_id, r.text) for r in once.collect()) == sorted([(r[0], r[1]) for r in rows] + [(4, prose(99, 60))])
    mixed = collections.Counter(r.text for r in corpus_pipeline.mixed(spark, twice, "").collect())
    assert mixed[rows[3][1]] <= 3 * 2 and max(n for t, n in mixed.items() if t != rows[3][1]) <= 2


def test_excess_of_small_sources_goes_to_the_others(spark):
    sizes = spark.createDataFrame([(0, "a", 10), (1, "b", 1000), (2, "c", 1000)], "source_no int, source string, source_size long")
    got = {r.source: r.target for r in source_mixture.source_targets(sizes).collect()}
    assert got["a"] == 20 and got["b"] == pytest.approx(2 * got["c"]) and sum(got.values()) == pytest.approx(3015)


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000])
def test_permutation_can_be_undone(count):
    there = sharding.permute(np.arange(count), count, seed=5)
    assert sorted(there) == list(range(count))
    assert (sharding.permute(there, count, seed=5, back=True) == np.arange(count)).all()


def test_shards_are_even_and_gapless(make_docs):
    rows = [*ODD, *((k, f"text {k}") for k in range(95))]
    got = sharding.shard_documents(make_docs(rows), shards=7).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {(r.doc_id, r.size, r.text_crc32) for r in got} == {
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows}


# -- benchmark leaks -------------------------------------------------------------

def test_leaks_are_found_and_near_misses_left(spark, make_docs):
    items = [(k, prose(50 + k, 30) + ". " + prose(80 + k, 12) + ".") for k in range(12)]
    filler = prose(7, 300)
    rows = [*ODD, (1, f"{filler} {items[3][1]} {filler}"), (2, items[5][1].upper().replace(" ", " | ")), (3, filler),
            (4, filler + " " + items[6][1].split(". ")[0])]  # the question without its answer
    table = spark.createDataFrame([*items, (90, None), (91, "")], "item_id long, text string")
    got = decontamination.find_leaks(make_docs(rows), table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 3), (2, 5)}
    assert decontamination.find_leaks(make_docs(rows), table.limit(0)).count() == 0


def test_one_changed_word_does_not_hide_a_leak(spark, make_docs):
    items = [(k, prose(150 + k, 14) + ". " + prose(180 + k, k) + ".") for k in (3, 4, 7, 12)]
    rows, want = [], set()
    for item_id, text in items:
        words = text.split()
        for k in range(len(words)):
            want.add((len(rows), item_id))
            rows.append((len(rows), " ".join([prose(7, 40), *words[:k], "altered.", *words[k + 1:], prose(8, 40)])))
    got = decontamination.find_leaks(make_docs(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_splitting_the_items_changes_no_leak(spark, make_docs, monkeypatch):
    items = [(k, prose(350 + k, 5 + k) + ". " + prose(380 + k, 3 + k % 5) + ".") for k in range(30)]
    items += [(100, items[3][1]), (101, items[3][1]), (102, None), (103, "... ")]  # equal and empty ones
    rows = [*ODD, *[(k, f"{prose(7, 90)} {changed(items[k][1], k, k % 3)} {prose(8, 200)}") for k in range(30)]]
    table = spark.createDataFrame(items, "item_id long, text string")
    whole = decontamination.find_leaks(make_docs(rows), table).collect()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 7)
    split = decontamination.find_leaks(make_docs(rows), table).collect()
    key = lambda r: (r.doc_id, r.item_id)
    assert [(key(r), pytest.approx(tuple(r))) for r in sorted(whole, key=key)] == [
        (key(r), tuple(r)) for r in sorted(split, key=key)]
    assert {(3, 3), (3, 100), (3, 101), (0, 0)} <= set(map(key, whole))


# -- licences --------------------------------------------------------------------

def test_automaton_knows_every_run():
    texts = [[1, 2, 1, 2, 3], [2, 1, 2, 2], [4]]
    runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    automaton = licence_scan.SuffixAutomaton(texts)
    r = random.Random(1)
    for _ in range(200):
        stream = [r.randint(1, 5) for _ in range(12)]
        state = length = 0
        for k, word in enumerate(stream, 1):
            state, length = automaton.step(state, length, word)
            assert length == max([n for n in range(k + 1) if not n or tuple(stream[k - n:k]) in runs])


def test_phrases_and_notices(make_docs):
    rows = [*ODD, (1, "Text. All Rights  Reserved, cc-by and CC BY"), (2, "Released under the MIT License."),
            (3, "cc x by; general public"), (4, "the gnu general public license general public license")]
    got = {r.doc_id: r for r in licence_scan.scan_licences(make_docs(rows)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 1, 7, "cc-by,reserved")
    assert (got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, None, "MIT", 1.0)
    assert (got[3].n_base, got[3].labels) == (0, "")
    assert (got[4].n_base, got[4].first_word, got[4].last_word) == (2, 2, 5)
    assert (got[901].n_words, got[906].n_words) == (0, 4)


# -- language --------------------------------------------------------------------

def test_gradients_match_small_steps():
    r = np.random.default_rng(1)
    net = language_id.Network.fresh(["a", "b", "c"], hidden=3, embedded=2)
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    x, y = r.integers(0, 255, (6, 4)).astype(np.uint8), np.array([0, 1, 2, 1])

    def loss():
        return -np.log(language_id.position_probabilities(net, x)[:, y, np.arange(4)]).mean()
    for name, gradient in language_id._gradients(net, x, y).items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old, ends = net.weights[name][place], []
        for step in (0.02, -0.02):
            net.weights[name][place] = old + step
            ends.append(loss())
        net.weights[name][place] = old
        assert (ends[0] - ends[1]) / 0.04 == pytest.approx(gradient[place], rel=0.05, abs=1e-4)


def test_languages_of_unseen_texts(make_docs):
    first, second = "ka lo mi pu ta".split(), "åsk øre ünd çel".split()

    def text(k):
        r = random.Random(k)
        return " ".join(r.choice((first, second)[k % 2]) for _ in range(60))
    name = ["one", "two"]
    net = language_id.fit_language_model(make_docs([(k, text(k), name[k % 2]) for k in range(60)]), steps=60)
    rows = [(k, text(k)) for k in range(100, 140)] + [(1, None), (2, ""), (3, "12 34 !"), (4, text(2) * 200)]
    got = {r.doc_id: r for r in language_id.identify_languages(make_docs(rows), net).collect()}
    assert all(got[k].lang_pred == name[k % 2] and 0.5 < got[k].score <= 1 for k in range(100, 140))
    assert [got[k].lang_pred for k in (1, 2, 3, 4)] == ["und", "und", "und", "one"]
    nothing = language_id.fit_language_model(make_docs([(1, "text", None)]))
    assert {r.lang_pred for r in language_id.identify_languages(make_docs(rows), nothing).collect()} == {"und"}


def test_copies_of_a_text_do_not_change_the_language_model(make_docs):
    rows = [(k, prose(k, 40), "one") for k in range(5)] + [(k, prose(k, 40).upper(), "two") for k in range(5, 9)]
    copies = [(k, *rows[0][1:]) for k in range(100, 130)]
    plain, repeated = (language_id.fit_language_model(make_docs(x), per_language=3, steps=3)
                       for x in (rows, rows + copies))
    assert all((plain.weights[k] == repeated.weights[k]).all() for k in plain.weights)


def test_a_task_takes_about_a_megabyte_of_text_at_once():
    text = "made up " * 12_500
    batch = pa.RecordBatch.from_arrays([pa.array(range(30)), pa.array([text] * 30)], ["doc_id", "text"])
    parts = list(text_slices(batch))
    assert sum(map(len, parts), 0) == 30 and max(map(len, parts)) <= 11


def test_sliced_texts_leave_no_memory_behind():
    """A worker lives longer than its tasks, so what it keeps of their texts adds up."""
    def held():
        return int(re.search(r"Pss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024

    texts = [" ".join(f"w{k}-{j}" for j in range(20_000)) for k in range(40)]
    batch = pa.record_batch([pa.array(range(40)), pa.array(texts)], ["doc_id", "text"])
    pa.default_memory_pool().release_unused()
    before = held()
    for part in text_slices(batch, 4 << 20):
        split_words(part.column(1))
    del part
    assert held() - before < 25
