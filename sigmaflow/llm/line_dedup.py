"""Removal of repeated passages by overlapping windows of three lines.

Every three consecutive lines of a text are hashed. A window that occurs more than
once in the corpus keeps its first occurrence; all lines that later occurrences cover
are removed, except where they overlap that window's own first occurrence. So every line
that is removed still stands at an earlier place. Long lines are first cut into pieces that
count as lines here, so that a passage on a single line is found too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sigmaflow.llm.tables import split_rows, stored

LINES = 3
#: A window is common if it makes up more than one in this many of all; so there are fewer common ones than this.
COMMON = 1000
#: Lines of more words are cut into pieces: at the ends of sentences, and after 16 words without one.
LONG_LINE = 50
PIECE = r"\s*(?:\S*[^\s.!?]\s+){0,15}\S+\s*"


def _pieces(text: str) -> Column:
    """The lines of ``text``, long ones in pieces: an array of ``line`` number and ``piece``."""
    def cut(line: Column, number: Column) -> Column:
        long = (F.length(line) > 2 * LONG_LINE) & (F.regexp_count(line, F.lit(r"\S+")) > LONG_LINE)
        pieces = F.when(long, F.regexp_extract_all(line, F.lit(PIECE), F.lit(0))).otherwise(F.array(line))
        return F.transform(pieces, lambda x: F.struct(number.alias("line"), x.alias("piece")))
    return F.flatten(F.transform(F.split(text, "\n", -1), cut))


def _windows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each window over the lines that aren't blank: ``first`` and ``last`` line, 128-bit hash."""
    numbered = F.transform(_pieces("text"), lambda x, i: F.struct(i.alias("at"), F.trim(x["piece"]).alias("line")))
    filled = rows.select(*keys, F.filter(numbered, lambda x: x["line"] != "").alias("filled"))
    count = F.size("filled") - (LINES - 1)
    shifted = [F.slice("filled", k + 1, count).alias(f"l{k}") for k in range(LINES)]
    windows = (filled.where(count > 0).select(*keys, F.explode(F.arrays_zip(*shifted)).alias("w")))
    text = [F.col(f"w.l{k}.line") for k in range(LINES)]
    return windows.select(*keys, F.col("w.l0.at").alias("first"), F.col(f"w.l{LINES - 1}.at").alias("last"),
                          F.xxhash64(*text).alias("h1"), F.xxhash64(F.lit(1), *reversed(text)).alias("h2"))


def _later_lines(windows: DataFrame) -> DataFrame:
    """The lines that later occurrences cover: ``doc_id``, ``row`` and the array ``removed``.

    Each occurrence is joined to the first one of its window. Those of common windows would meet
    in a few tasks, so they are joined in place: their number is bounded, whatever the input.
    """
    place, key = F.struct("doc_id", "row", "first", "last"), ["h1", "h2"]
    repeated = stored(windows.groupBy(*key).agg(F.min(place).alias("keep"), F.count("*").alias("times"))
                      .where("times > 1"), "repeated")
    is_common = F.col("times") > windows.count() / COMMON
    common = F.broadcast(repeated.where(is_common).select(*key, "keep"))
    others = windows.join(common.select(*key), key, "left_anti")
    found = windows.join(common, key).unionByName(others.join(repeated.where(~is_common).select(*key, "keep"), key))
    # A later occurrence may overlap the first one of the same window, which stays.
    same = (F.col("doc_id") == F.col("keep.doc_id")) & (F.col("row") == F.col("keep.row"))
    start = F.when(same, F.greatest("first", F.col("keep.last") + 1)).otherwise(F.col("first"))
    spans = found.where(place != F.col("keep")).groupBy("doc_id", "row").agg(
        F.collect_set(F.struct(start.alias("first"), "last")).alias("spans"))
    lines = F.flatten(F.transform("spans", lambda x: F.sequence(x["first"], x["last"])))
    return spans.select("doc_id", "row", F.array_distinct(lines).alias("removed"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove repeated three-line passages from ``docs(doc_id, text)``.

    Lines end at a newline and are compared without outer blanks; blank lines are passed
    over, and removed where they lie between removed ones. The first occurrence is the one
    with the smallest doc_id and position. Returns ``doc_id``, ``text`` without the removed
    lines, ``n_lines``, ``n_removed`` and ``removed`` (numbers from 0 of the lines removed whole;
    a long line can also lose some of its pieces). A text of fewer than three lines and pieces
    that are not blank is left as it is; a null text stays null with no
    lines; other columns are ignored; an empty table gives none. Rows that
    repeat a doc_id with another text are compared like any others; rows equal in both are
    treated alike.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("row"))
    lost = stored(_later_lines(stored(_windows(rows, ["doc_id", "row"]), "windows")), "lost_lines")
    touched, whole = split_rows(rows, lost.select("doc_id"), "doc_id")
    touched = touched.join(lost, ["doc_id", "row"], "left").withColumn(
        "pieces", F.when(F.col("removed").isNotNull(), _pieces("text")))
    left = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), F.col("removed"))
    touched = touched.withColumn("stay", F.transform(left, lambda i: F.get("pieces", i)))
    joined = F.transform("stay", lambda x, i: F.concat(
        F.when(F.get("stay", i - 1)["line"] != x["line"], "\n").otherwise(""), x["piece"]))
    gone = F.array_except(F.sequence(F.lit(0), F.size(F.split("text", "\n", -1)) - 1), F.col("stay.line"))
    touched = touched.select("doc_id", "text", F.array_join(joined, "").alias("shorter"), gone.alias("removed"))
    nothing = whole.select("doc_id", "text", F.lit(None).cast("string").alias("shorter"),
                           F.lit(None).cast("array<int>").alias("removed"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return touched.unionByName(nothing).select(
        "doc_id", F.coalesce("shorter", "text").alias("text"),
        F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"),
        F.size(removed).alias("n_removed"), removed.alias("removed"))
