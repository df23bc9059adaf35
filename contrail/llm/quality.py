"""Quality rules: counts of repeats and symbols, and divergence from what a language usually looks like.

Two histograms of each document are compared with its language's by Jensen-Shannon distance (0: equal,
1: nothing in common): kinds of characters, and common words.  The languages' own histograms are
summed over all documents that pass the counting rules, so they describe this corpus, not a
chosen sample.  How far a document's common words may be off follows from how far a text without any is
from its language.  Short documents are judged by the counting rules only, since their histograms
say little.

Everything is expressed in column functions.  The counts of each document are computed in one pass and
kept in the shared folder, a few numbers per document; the references are one row per
language.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.sources import read_table
from contrail.session import shared_dir

#: Very common words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "as"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "qui"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
BLANKS = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Words that a document needs before its histograms are compared.
MIN_COMPARED_WORDS = 100
MAX_CHARACTER_DISTANCE = 0.25
#: Most of the word distance that a text without common words has, after what chance adds.
MAX_WORD_DISTANCE_SHARE = 0.65
#: Chance alone puts n words of usual text at a squared distance of about this / n: one term per degree of freedom.
CHANCE_DISTANCE = 12 / (8 * math.log(2))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, character_distance, word_distance).

    `docs` has a unique `doc_id`, `text` and `lang`; other columns are ignored.  Null texts are empty: they fail.  The distances
    are null for documents under MIN_COMPARED_WORDS words; documents of null or unlisted language are
    compared with the characters of all languages together, and not by words.
    """
    shared_dir(docs.sparkSession)
    counts = _counts(docs).checkpoint(eager=True)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual = (counts.where(~base_failed).groupBy("language")
             .agg(F.array(*(F.sum(F.col("characters")[i]) for i in range(7))).alias("characters"),
                  F.array(*(F.sum(F.col("common")[i]) for i in range(13))).alias("common")).collect())
    everything = [float(sum(r.characters[i] for r in usual)) for i in range(7)]
    characters = _reference({r.language: r.characters for r in usual if r.language}, everything)
    common = _reference({r.language: r.common for r in usual if r.language}, None)
    compared = F.col("n_words") >= MIN_COMPARED_WORDS
    # Where the language's own documents have no common words, nothing can be told from them.
    without = F.nullif(jensen_shannon(F.array(*map(F.lit, [0] * 12 + [1])), common), F.lit(0.0))
    usual_words = F.pow("word_distance", F.lit(2)) <= F.pow(MAX_WORD_DISTANCE_SHARE * without, F.lit(2)) + CHANCE_DISTANCE / F.col("n_words")
    return (counts.withColumn("base_failed", base_failed)
            .withColumn("character_distance", F.when(compared, jensen_shannon(F.col("characters"), characters)))
            .withColumn("word_distance", F.when(compared, jensen_shannon(F.col("common"), common)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
                     & F.coalesce(usual_words, F.lit(True))).alias("kept"),
                    "character_distance", "word_distance"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules."""
    kept = quality_verdicts(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return quality_verdicts(read_table(spark, source_dir, "documents"))


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Distance between an array of counts and one of shares that add up to 1; null if either is null or the counts are all 0."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    # Against the mean m of both: (p log2(p / m) + q log2(q / m)) / 2 for each entry.
    part = F.zip_with(F.transform(counts, lambda x: x / F.nullif(total, F.lit(0.0))), reference, lambda p, q: (
        F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0) + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0)) / 2)
    return F.sqrt(F.greatest(F.aggregate(part, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def _reference(by_language: dict[str, list[int]], otherwise: list[float] | None) -> Column:
    """The shares of the document's language, as literals."""
    def shares(counts):
        total = sum(counts)
        return F.array(*(F.lit(float(x) / total) for x in counts)) if total else F.lit(None).cast("array<double>")

    chosen = F.lit(None).cast("array<double>") if otherwise is None else shares(otherwise)
    for language, counts in by_language.items():
        chosen = F.when(F.col("language") == language, shares(counts)).otherwise(chosen)
    return chosen


def _counts(docs: DataFrame) -> DataFrame:
    """The numbers that the rules need, one row per document; `language` is null unless listed."""
    def without(characters: str) -> Column:
        return F.char_length(F.translate("text", characters, ""))

    length = F.char_length("text")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).alias("language"))
    split = texts.select(
        "doc_id", "language", F.array_remove(F.split(F.translate("text", BLANKS, " " * len(BLANKS)), " "), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.translate(x, BLANKS + " ", "") != "").alias("lines"),
        length.alias("length"), without(BLANKS + " ").alias("word_chars"), (length - without(SYMBOLS)).alias("symbols"),
        (F.octet_length("text") - length).alias("beyond_ascii"), (length - without("0123456789")).alias("digits"),
        (length - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("capitals"), (length - without(".,;:!?'\"()-")).alias("marks"))
    hashed = split.select(
        "*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter("words", lambda w: w.isin(*{w for own in COMMON_WORDS.values() for w in own})).alias("common_words"))
    windows = hashed.withColumn("windows", F.when(F.size("hashes") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - 3), lambda i: F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2)))))
    # Only documents with equal windows need to know where these are.
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.sort_array(F.transform(F.filter(F.transform("ordered", lambda x, k: F.struct(
        x["i"].alias("i"), ((x["h"] == F.get("ordered", k + 1)["h"]) | (x["h"] == F.get("ordered", k - 1)["h"])).alias("again"))),
        lambda x: x["again"]), lambda x: x["i"]))
    # Windows cover three words each, less what the window before covers already.
    covered = F.aggregate(repeated, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    lists = F.lit(None).cast("array<string>")
    for language, own in COMMON_WORDS.items():
        lists = F.when(F.col("language") == language, F.array(*map(F.lit, own))).otherwise(lists)
    found = ordered.withColumn("found", F.transform(lists, lambda w: F.size(F.filter("common_words", lambda x: x == w))))
    rest = F.size("words") - F.aggregate("found", F.lit(0), lambda a, x: a + x)
    kinds = ["digits", "capitals", "symbols", "marks", "beyond_ascii"]
    blank = F.col("length") - F.col("word_chars")
    return found.select(
        "doc_id", "language", F.size("words").cast("long").alias("n_words"), F.col("word_chars").cast("long"),
        F.col("symbols").cast("long").alias("n_symbols"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(*kinds, blank, F.col("word_chars") - sum((F.col(k) for k in kinds), F.lit(0))).alias("characters"),
        F.concat("found", F.array(rest)).alias("common"))
