"""Secrets in texts, with false positives removed by a random forest.

A pattern finds strings that could be keys or passwords: long ones anywhere, and any value that
is given to a name such as ``password``. Most such strings are digests,
card numbers, host names or paths, so a forest trained on labelled findings looks at the
string's length, its changes between kinds of characters, how much of it dictionary words
cover, whether it looks like a path, and the words around it. Patterns, features and
forest are all Spark expressions and Spark's own learner.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, functions as F

from sigmaflow.llm.tables import stored

#: Characters before and after a candidate that are looked at.
NEAR = 40
#: Words that names, hosts and paths are made of.
DICTIONARY = ["about", "account", "address", "admin", "api", "app", "archive", "asset", "backup", "blog", "build",
              "cache", "client", "cloud", "com", "config", "content", "data", "date", "default", "demo", "doc",
              "download", "example", "false", "file", "font", "group", "home", "host", "html", "http", "image", "img",
              "index", "item", "lib", "list", "local", "log", "mail", "main", "media", "model", "name", "net", "node",
              "none", "null", "number", "optional", "order", "org", "package", "page", "part", "path", "photo", "post",
              "product", "project", "public", "report", "required", "sample", "script", "server", "service", "site",
              "source", "src", "static", "string", "style", "table", "temp", "test", "theme", "thumb", "true",
              "undefined", "update", "upload", "user", "version", "video", "web", "www"]
SECRET_WORDS = r"(?i:api.?key|auth(?!ors?(?![a-z]))|bearer|credential|passw|private|pwd|secret|token)"
OTHER_WORDS = r"(?i)(card|checksum|commit|digest|etag|hash|host|href|order|path|revision|sha|src|url|uuid|version)"
#: The rest of a name with a secret word in it, up to its value or the value's quote.
_GIVEN = r"[A-Za-z0-9_.\-]{0,80}+[\"']?[ \t]{0,8}[=:>]{1,2}+[ \t]{0,8}+(?i:(?:bearer|basic)[ \t]{1,8}+)?"
NAME = r"(?<![A-Za-z0-9_])[A-Za-z0-9_.\-]{0,80}?" + SECRET_WORDS + _GIVEN
#: The value of such a name: all between its quotes, or up to a blank or separator.
VALUE = r"""(?:"[^"\n]{4,256}(?=")|'[^'\n]{4,256}(?=')|[^\s"'`,;&<>(){}\[\]]{4,})"""
#: At least 16 characters of keys and paths, with a digit among them; '=' only pads their end.
LONG = (r"(?<![A-Za-z0-9_+/.\-])(?=[A-Za-z_+/.\-]*+[0-9])[A-Za-z0-9_+/.\-]{16,}+"
        r"(?:={1,2}(?![^\s\"'`,;&<>(){}\[\]]))?")
CANDIDATE = f"{NAME}{VALUE}|{LONG}"
FEATURES = ["length", "transitions", "digits", "upper", "distinct", "dictionary", "path", "reference", "assigned",
            "quoted", "secret_words", "other_words"]


def find_candidates(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Every candidate of ``docs.text`` with the ``keys`` of its row, ``start`` (characters from
    0), ``finding`` and the text just ``before`` and ``after`` it."""
    rows = docs.select(*keys, "text").where(F.col("text").rlike(CANDIDATE))
    rows = rows.select(*keys, F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
                       F.split("text", CANDIDATE, -1).alias("between"))
    # What stands before a match begins with the match before it, which may be the value's name.
    parts = F.arrays_zip(F.col("found"), F.concat(F.array(F.lit("")), F.col("found")).alias("previous"),
                         F.col("between"), F.slice("between", F.lit(2), F.size("found")).alias("after"))
    sizes = F.transform(F.arrays_zip("found", "between"), lambda x: F.coalesce(F.length(x["found"]), F.lit(0))
                        + F.length(x["between"]))
    rows = rows.select(*keys, F.slice(parts, F.lit(1), F.size("found")).alias("parts"), sizes.alias("sizes"))
    rows = rows.select(*keys, "sizes", F.posexplode("parts").alias("k", "part"))
    earlier = F.aggregate(F.slice("sizes", F.lit(1), F.col("k")), F.lit(0), lambda s, x: s + x)
    rows = rows.withColumn("finding", F.regexp_replace("part.found", f"^{NAME}[\"']?(?=.{{4,}}$)", ""))
    name = F.expr("left(part.found, length(part.found) - length(finding))")
    return rows.select(*keys, (earlier + F.length("part.between") + F.length(name)).alias("start"), "finding",
                       F.right(F.concat("part.previous", "part.between", name), F.lit(NEAR)).alias("before"),
                       F.left("part.after", F.lit(NEAR)).alias("after"))


def _share(pattern: str) -> Column:
    """Share of the finding's characters that ``pattern`` matches."""
    return 1 - F.length(F.regexp_replace("finding", pattern, "")) / F.length("finding")


def with_features(candidates: DataFrame) -> DataFrame:
    """Add the numbers that the forest looks at."""
    runs = F.regexp_count("finding", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
    flag = {"path": F.col("finding").rlike(r"/.*/|\.[a-z]{2,5}$|^\.?/"),
            "reference": F.col("finding").rlike(r"^\$|^[A-Za-z_]+(\.[A-Za-z_]+)+$"),
            "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$"), "quoted": F.col("before").rlike(r"[\"']$"),
            "secret_words": F.col("before").rlike(f"{SECRET_WORDS}([^\\n]{{0,12}}|{_GIVEN}[\"']?)$"),
            "other_words": F.col("before").rlike(OTHER_WORDS + r"[^\n]{0,12}$")}
    return candidates.withColumns({
        "length": F.length("finding").cast("double"), "transitions": (runs - 1) / F.length("finding"),
        "digits": _share("[0-9]"), "upper": _share("[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split("finding", ""))) / F.length("finding"),
        "dictionary": _share("(?i)(" + "|".join(DICTIONARY) + ")"), **{k: v.cast("double") for k, v in flag.items()}})


def train_forest(labelled: DataFrame, trees: int = 40, depth: int = 6, seed: int = 7) -> PipelineModel | None:
    """Fit the forest to ``labelled(text, finding, is_secret)``: texts in which a string was
    found and judged. Rows with nulls, or whose finding is no candidate, are passed over. Without
    both secrets and others left to learn from, there is no forest."""
    known = labelled.dropna(subset=["text", "finding", "is_secret"]).select(
        "text", F.col("finding").alias("judged"), F.col("is_secret").cast("double").alias("label"))
    rows = with_features(find_candidates(known, ["judged", "label"]).where("finding = judged"))
    rows = stored(rows.select("label", *FEATURES), "findings")  # the learner reads them several times
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def scan_secrets(docs: DataFrame, forest: PipelineModel | None, least: float = 0.5) -> DataFrame:
    """Find the secrets in every whole text of ``docs(doc_id, text)``.

    Returns one row for each finding that the forest gives at least ``least``: ``doc_id``,
    ``start`` (characters from 0), ``length``, ``preview`` (its first four characters; the
    secret itself isn't copied), ``sha256`` of it, to tell equal ones, and ``score``. Null
    and empty texts have none, and nor has an empty table; other columns are ignored; repeated rows
    are each scanned. Without a forest nothing can be judged, and no row is returned.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = with_features(find_candidates(rows, ["doc_id"]))
    if forest is None:
        judged = found.withColumn("score", F.lit(0.0)).limit(0)
    else:
        judged = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return (judged.where(F.col("score") >= least)
            .select("doc_id", "start", F.length("finding").alias("length"),
                    F.left("finding", F.lit(4)).alias("preview"), F.sha2("finding", 256).alias("sha256"), "score"))
