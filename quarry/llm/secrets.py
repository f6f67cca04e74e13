"""Find secrets in texts, and use labelled findings to leave out false alarms.

Every long run of code-like characters with a digit in it is a candidate, and so is every
value, however short, that is assigned to a name or stands quoted after one. A random forest
then judges how the candidate is built, how much of it is dictionary words, where the text
comes from, and which words stand around it. Everything runs as DataFrame functions and
Spark ML; texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.characters import bounded_sample
from quarry.session import shared_dir

LEAST_LENGTH = 16
TRAINING_FINDINGS = 20_000  # of each label, at most

# Words that people use in names, paths and placeholders, but that random secrets lack.
DICTIONARY = ("example", "sample", "test", "dummy", "fake", "mock", "placeholder", "change", "your", "here", "insert", "default",
              "secret", "token", "password", "passwd", "api", "key", "auth", "access", "private", "public", "user", "admin",
              "client", "server", "service", "account", "name", "value", "config", "version", "build", "commit", "release",
              "http", "https", "www", "com", "org", "net", "mail", "file", "path", "index", "page", "image", "data", "base",
              "test", "local", "host", "node", "module", "package", "library", "license", "the", "and", "for", "with")

# Looked for only where a run begins, so ordinary words cost one look each.
_CANDIDATE = r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*[0-9])[A-Za-z0-9_+/=-]{%d,}" % LEAST_LENGTH

# What leads to a value: a name with a sign of assignment, or a name before a single quoted word.
_LEAD = r"""([A-Za-z_]["'`\])]*+\s*+(?:=>|:=|[=:])\s*+["'`]?|[A-Za-z_]\s++["'`](?=[^\s"'`]++["'`]))(?=[^\s"'`=:])"""
_MARK = "\x01"  # put before such values while texts are cut into words
_VALUE = r"""\x01(?:[^\s"'`\x01]++(?=["'`])|[^\s"'`\x01]*[^\s"'`\x01,;.)\]}>])"""


def find_candidates(docs: DataFrame) -> DataFrame:
    """Each candidate of each whole text: doc_id, path, word_no, candidate, before, after.

    ``before`` and ``after`` hold the two words on each side, lower-cased, with what is
    glued to the candidate. ``path`` is where the text comes from; it may be NULL. NULL and empty texts
    have no candidates, repeated documents have theirs repeatedly. Other columns are ignored.
    """
    words = docs.select("doc_id", "path", "text").filter(F.col("text").rlike(f"{_CANDIDATE}|{_LEAD}")) \
        .withColumn("text", F.regexp_replace(F.translate("text", _MARK, ""), _LEAD, f"$1{_MARK}")) \
        .select("doc_id", "path", F.split("text", r"\s+").alias("words"))
    long_words = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("i"), w.alias("word"))),
                          lambda x: x["word"].contains(_MARK) | (F.length(x["word"]) >= LEAST_LENGTH) & x["word"].rlike(_CANDIDATE))
    around = lambda first: F.array_join(F.slice("words", first, 2), " ")
    place = words.withColumn("at", F.explode(long_words)).withColumn("i", F.col("at.i"))
    start = F.greatest(F.col("i") - 1, F.lit(1))
    before = F.array_join(F.slice("words", start, F.col("i") + 1 - start), " ")
    found = place.select("doc_id", "path", F.col("i").alias("word_no"), before.alias("left"), around(F.col("i") + 2).alias("right"),
                         F.col("at.word").alias("word")) \
        .withColumn("candidate", F.explode(F.regexp_extract_all("word", F.lit(f"({_VALUE}|{_CANDIDATE})"), 1)))
    plain = lambda c: F.translate(c, _MARK, "")
    glued = lambda n: F.expr(f"substring_index(word, candidate, {n})")
    return found.select("doc_id", "path", "word_no", plain("candidate").alias("candidate"),
                        plain(F.lower(F.concat_ws(" ", "left", glued(1)))).alias("before"),
                        plain(F.lower(F.concat_ws(" ", glued(-1), "right"))).alias("after"))


def _features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """What the forest sees of a finding."""
    text, size = F.col("candidate"), F.length("candidate")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    last_word = lambda c: F.regexp_extract(c, r"([a-z_]{2,})[^a-z]*$", 1)
    listed: Column = F.regexp_replace(F.lower(text), "|".join(sorted(set(dictionary), key=lambda w: (-len(w), w))), "")
    return findings.withColumns({
        "f_length": size.cast("double"),
        "f_transitions": F.regexp_count(kinds, F.lit("a+|A+|0+|[^aA0]+")) / size,
        "f_pairs": F.regexp_count(F.lower(text), F.lit("[bcdfghjklmnpqrstvwxz][aeiouy]")) / size,
        "f_digits": share("[0-9]"), "f_upper": share("[A-Z]"), "f_hex": share("[0-9a-f]"), "f_symbols": share("[_+/=-]"),
        "f_dictionary": 1 - F.length(listed) / size,
        "f_test_path": F.coalesce(F.lower("path").rlike("test|example|sample|mock|fixture|doc"), F.lit(False)).cast("double"),
        "f_assigned": F.col("before").rlike(r"[=:]\W*$").cast("double"),
        "f_quoted": F.col("before").rlike("[\"'`]$").cast("double"),
        "f_before": last_word(F.col("before")), "f_after": F.regexp_extract("after", "([a-z_]{2,})", 1),
        "f_path": F.regexp_extract(F.coalesce("path", F.lit("")), r"([^./]*)$", 1)})


def fit_filter(findings: DataFrame, dictionary: Sequence[str] = DICTIONARY, training_findings: int = TRAINING_FINDINGS) -> PipelineModel | None:
    """Learn from labelled findings: those of find_candidates with ``is_secret`` 0 or 1.

    About ``training_findings`` of each label are used. Findings without a label are left out;
    without any labelled finding there is no model.
    """
    shared_dir(findings.sparkSession)
    known = bounded_sample(findings.filter("is_secret in (0, 1)").checkpoint(), "is_secret", training_findings)
    if known.isEmpty():
        return None
    rows = _features(known, dictionary).withColumn("label", F.col("is_secret").cast("double"))
    features = [c for c in rows.columns if c.startswith("f_")]
    hashed = FeatureHasher(inputCols=features, outputCol="features", numFeatures=512)
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, featureSubsetStrategy="onethird", seed=5)
    return Pipeline(stages=[hashed, forest]).fit(rows)


def scan_secrets(docs: DataFrame, model: PipelineModel | None, dictionary: Sequence[str] = DICTIONARY) -> DataFrame:
    """All candidates with ``score``, the forest's probability (0 to 1), and ``is_secret`` from 0.5 on.

    Without a model nothing can be ruled out: ``score`` is NULL and every candidate counts as a secret.
    """
    found = find_candidates(docs)
    if model is None:
        return found.select("*", F.lit(None).cast("double").alias("score"), F.lit(True).alias("is_secret"))
    # A forest that has seen no secret knows one class only.
    score = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    judged = model.transform(_features(found, dictionary)).withColumn("score", score)
    return judged.select(*found.columns, "score", (F.col("score") >= 0.5).alias("is_secret"))
