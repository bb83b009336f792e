"""Periodic runs, quality rules and the manifest, against plain recomputation on rows made for the tests."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from sigmaflow.llm import manifest, periodic_runs, quality_rules

BLANK = r"[^\x20\x09-\x0D]+"


def words_of(text):
    return re.findall(BLANK, text or "")


# -- periodic runs ---------------------------------------------------------------

def runs_by_trial(w, min_length, min_periods):
    """Every period at every place, the smallest one of each stretch."""
    found = []
    for p in range(1, len(w) // min_periods + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            part = w[i:j + p]
            if j > i and len(part) >= max(min_length, min_periods * p) and not any(
                    part[q:] == part[:-q] for q in range(1, p)):
                found.append((i, len(part), p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_length, min_periods", [(24, 3), (6, 2), (1, 2)])
def test_runs_match_a_trial_of_every_period(make_docs, min_length, min_periods):
    r, rows = random.Random(7), [(1, None), (2, ""), (3, " \n\t"), (4, "a"), (5, "a " * 30_000), (6, "x y z"), (6, "x y z")]
    for k in range(400):
        letters, w = "abcde"[:r.choice([1, 2, 3, 5])], []
        while len(w) < 100:
            w += [r.choice(letters) for _ in range(r.randrange(1, 9))] * r.randrange(1, 9)
        rows.append((100 + k, "\n ".join(w)))
    got = periodic_runs.collapse_runs(make_docs(rows), min_length, min_periods).collect()
    assert sorted(g.doc_id for g in got) == sorted(i for i, _ in rows)
    texts = dict(rows)
    for g in got:
        w = words_of(texts[g.doc_id])
        runs = [tuple(x) for x in g.runs]
        assert g.n_words == len(w)
        assert runs == ([(0, 30_000, 1)] if g.doc_id == 5 else runs_by_trial(w, min_length, min_periods))
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert g.text == " ".join(x for i, x in enumerate(w) if i not in gone)


def test_runs_of_an_empty_table(make_docs):
    assert periodic_runs.collapse_runs(make_docs([])).collect() == []


# -- quality rules ---------------------------------------------------------------

def counts_by_hand(text):
    w = words_of(text)
    windows = collections.Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    repeated = {j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if words_of(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_match_plain_recomputation(make_docs):
    r = random.Random(3)
    rows = [(1, None), (2, ""), (3, "\n \n"), (4, "a b c\na b c\n\n a b c"), (5, "漢字 <é> 100% & # |\n" * 4), (6, "one"), (6, "one"),
            (7, " ".join(r.choice("abcdefgh") for _ in range(20_000)))]
    rows += [(10 + k, "".join(r.choice(["a", "b", "cd", "\n", " ", "  ", "*", "é"]) for _ in range(r.randrange(300))))
             for k in range(200)]
    got = quality_rules.judge_documents(make_docs(rows)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for g in got:
        want = counts_by_hand(texts[g.doc_id])
        assert (g.n_words, g.word_chars, g.n_symbols, g.n_dup_lines, g.n_repeat_words) == want
        assert g.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (g.kept and g.base_failed)


def page(seed, n=60):
    r = random.Random(seed)
    return "\n".join(" ".join("w" + "".join(r.choices("abcdefgh", k=6)) for _ in range(10)) for _ in range(n // 10))


def test_common_lines_go_and_pages_of_nothing_else_are_rejected(make_docs):
    menu = [page(5000 + k, 10) for k in range(9)]
    r = random.Random(1)
    pages = [(1000 + k, "\n".join([page(k), *(m.upper() for m in r.sample(menu, 3))]), None, "a") for k in range(300)]
    menus = [(100 + k, "\n".join(r.sample(menu, 7) + [f"page number {k} stands here"]), None, "a") for k in range(60)]
    elsewhere = [(200, menus[0][1] + "\nand more", None, "b"), (201, menus[0][1], None, None)]
    # Two hundred near copies of one text are no habit of the host.
    copies = [(300 + k, page(999, 200).replace("wa", f"{chr(97 + k % 26)}{chr(97 + k // 26)}", k % 3), None, "a") for k in range(200)]
    docs = make_docs(pages + menus + elsewhere + copies)
    judged = quality_rules.judge_documents(docs)
    verdict = {g.doc_id: g for g in judged.collect()}
    assert all(verdict[i].kept and verdict[i].n_common_words == 30 for i, *_ in pages)
    assert not any(verdict[i].kept or verdict[i].base_failed for i, *_ in menus)
    assert all(verdict[i].kept for i, *_ in elsewhere + copies)
    texts = {t.doc_id: t.text for t in quality_rules.without_common_lines(docs, judged).collect()}
    assert texts == {**{i: page(i - 1000) for i, *_ in pages}, **{i: t for i, t, *_ in elsewhere + copies}}


def test_rules_on_an_empty_table(make_docs):
    docs = make_docs([])
    judged = quality_rules.judge_documents(docs)
    assert judged.collect() == [] and quality_rules.without_common_lines(docs, judged).collect() == []


# -- manifest --------------------------------------------------------------------

def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields):
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def reduced(level):
    while len(level) > 1:
        level = [digest("".join(level[k:k + 3])) for k in range(0, len(level), 3)]
    return level[0]


def test_manifest_of_uneven_sources(spark):
    r, rows = random.Random(5), []
    for source, n in [(None, 1), ("", 2), ("é", 3), ("b", 9), ("a", 10), ("z", 28), ("hot", 250), ("c", 82)]:
        rows += [(0, source, r.choice([None, "en"]), r.choice([None, 7]), r.choice([None, "", "two\nlines", "é" * 50]))
                 for _ in range(n)]
    r.shuffle(rows)
    rows = [(k, *row[1:]) for k, row in enumerate(rows)] + [(3, *rows[3][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").selectExpr(
        "*", "1 as pos", "2 as tree", "3 as id", "'x' as digest", "4 as total")
    received = manifest.row_digest("doc_id", "source", "lang", "n_chars", F.translate("text", "\n", ""))
    got = manifest.prove_rows(docs, received, levels=2).collect()  # several superblocks of 9 rows
    assert len(got) == len(rows)
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: reduced([leaf(*row) for row in sorted((x for x in rows if x[1] == s), key=lambda x: x[0])])
             for s in sources}
    root, texts = reduced([trees[s] for s in sources]), {row[0]: row for row in rows}
    for g in got:
        row = texts[g.doc_id]
        assert (g.leaf, g.subroot, g.root) == (leaf(*row), trees[row[1]], root)
        assert manifest.fold(g.leaf, g.proof) == root
        assert g.verified == (row[4] is None or "\n" not in row[4]) == (g.folded_root == root)


def test_manifest_of_one_row_and_of_none(make_docs):
    docs = make_docs([(1, "text")]).withColumn("n_chars", F.lit(4))
    only = manifest.prove_rows(docs).collect()
    assert [(r.leaf, r.proof, r.verified) for r in only] == [(leaf(1, None, None, 4, "text"), [], True)]
    assert only[0].root == only[0].subroot == only[0].leaf
    assert manifest.prove_rows(docs.where("false")).collect() == []
