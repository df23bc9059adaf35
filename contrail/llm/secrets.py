"""Find secrets in text: assignments to telling names, access keys, long hexadecimal strings, and random-looking strings.

The first three are patterns.  The last are found by Shannon entropy: over every stretch of
WINDOW characters of a candidate string, moved on by one character at a time, with the counts of the
characters updated for the one that enters and the one that leaves.  How much entropy is
suspicious depends on the string's kind of characters; strings on the allow-list of
harmless forms are passed over.

All of it is column functions: no shuffle, and no row needs another one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.sources import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
MIN_ASSIGNED = 6
WINDOW = 20
#: Least entropy in bits of some stretch, by kind of string: 99 of 100 random strings of WINDOW characters have more.
#: They are drawn from 16 hexadecimal digits, 32 capitals and digits (base32), 36 small letters and digits, or all 62.
MIN_ENTROPY = {"hex": 2.9, "upper": 3.34, "lower": 3.4, "mixed": 3.64}
#: Harmless forms: only letters and joints (words), only digits and joints (dates, numbers), UUIDs, a word with a number, and
#: paths of words and numbers.
ALLOWED = (r"^([A-Za-z+/_=-]+|[0-9+/_=-]+|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[A-Z]?[a-z]+[0-9]{1,4}"
           r"|/?(([A-Za-z]+[0-9]{0,4}|[0-9]{1,4})[/_=-]+)+[A-Za-z]*[0-9]{0,4})$")
KINDS = ("assign", "access", "hex", "entropy")


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, found) for every document: found holds (start, kind, end) of every secret by start, then kind.

    `docs` has `doc_id` and `text`; other columns are ignored.  Positions are code points from 0, the end exclusive;
    kind is a position in KINDS.  Null and empty texts have none.  An entropy span overlaps no other one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    values = F.regexp_extract_all("text", F.lit(ASSIGN), 2)
    assigned = F.filter(_matches(ASSIGN), lambda m: F.char_length(F.get("values", m["index"])) >= MIN_ASSIGNED)
    base = (texts.withColumn("values", F.when(F.col("text").rlike(ASSIGN), values))
            .withColumn("assign", F.when(F.col("values").isNotNull(), assigned))
            .withColumn("access", F.when(F.contains("text", F.lit("AKIA")), _matches(ACCESS)))
            .withColumn("hex", F.when(F.col("text").rlike(HEX), _matches(HEX)))
            .withColumn("candidates", F.when(F.col("text").rlike(CANDIDATE), _matches(CANDIDATE))))
    named = [_spans(F.col(kind), i) for i, kind in enumerate(KINDS[:3])]
    known = base.select("doc_id", "candidates", F.concat(*named).alias("known"))
    random = F.when(F.col("candidates").isNotNull(), F.filter(_apart("candidates", "known"), lambda c: _suspicious(c["match"])))
    return known.select("doc_id", F.array_sort(F.concat("known", _spans(random, 3))).alias("found"))


def _spans(matches: Column, kind: int) -> Column:
    return F.transform(F.coalesce(matches, F.array().cast(_MATCHES)), lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document, counted and listed as kind:start:end."""
    found = find_secrets(read_table(spark, source_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")

    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


_MATCHES = "array<struct<index: int, start: int, end: int, match: string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """What `join` makes of the first 1, 2, 3 ... of some whole numbers from 0 on, by doubling the span that each place covers."""
    spans = F.transform(F.sequence(F.lit(0), F.floor(F.log2(F.size(values))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))

    def double(covered: Column, span: Column) -> Column:
        return F.zip_with(covered, F.concat(F.array_repeat(F.lit(0), span), F.slice(covered, F.lit(1), F.size(covered) - span)), join)

    return F.when(F.size(values) > 0, F.aggregate(spans, values, double)).otherwise(values)


def _matches(pattern: str) -> Column:
    """All matches in `text` in order.  Positions follow from the lengths of the matches and of what lies between them."""
    found = F.struct(F.regexp_extract_all("text", F.lit(pattern), 0).alias("matches"),
                     F.transform(F.split("text", pattern, -1), lambda x: F.char_length(x)).alias("between"))

    def placed(f: Column) -> Column:
        steps = F.zip_with(f["matches"], F.slice(f["between"], F.lit(1), F.size(f["matches"])), lambda m, gap: F.char_length(m) + gap)
        return _with(_running(steps, lambda a, b: a + b), lambda ends: F.transform(f["matches"], lambda m, i: F.struct(
            i.alias("index"), (F.get(ends, i) - F.char_length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("match"))))

    return _with(found, placed)


def _apart(matches: str, spans: str) -> Column:
    """The matches that overlap no span.  Matches don't overlap each other, so in order of their starts a look to both sides is enough."""
    both = F.array_sort(F.concat(
        F.transform(spans, lambda k: F.struct(k["start"].alias("start"), F.lit(False).alias("match"), k["end"].alias("end"), F.lit("").alias("text"))),
        F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(True).alias("match"), m["end"].alias("end"), m["match"].alias("text")))))

    def free(all_: Column) -> Column:
        reach = _running(F.transform(all_, lambda x: F.when(x["match"], 0).otherwise(x["end"])), lambda a, b: F.greatest(a, b))
        return _with(reach, lambda ends: F.filter(F.transform(all_, lambda x, i: F.when(
            x["match"] & (F.get(ends, i) <= x["start"]) & F.coalesce(F.get(all_, i + 1)["match"] | (F.get(all_, i + 1)["start"] >= x["end"]), F.lit(True)),
            F.struct(i.alias("index"), x["start"].alias("start"), x["end"].alias("end"), x["text"].alias("match")))), lambda x: x.isNotNull()))

    return _with(both, free)


def _suspicious(text: Column) -> Column:
    least = (F.when(text.rlike("^[0-9a-fA-F]+$"), MIN_ENTROPY["hex"]).when(~text.rlike("[a-z]"), MIN_ENTROPY["upper"])
             .when(~text.rlike("[A-Z]"), MIN_ENTROPY["lower"]).otherwise(MIN_ENTROPY["mixed"]))
    return ~text.rlike(ALLOWED) & (window_entropy(text) >= least)


def window_entropy(text: Column) -> Column:
    """The largest Shannon entropy, in bits, of any WINDOW consecutive characters of a text that has as many at least.

    A window's entropy is log2(WINDOW) - s / WINDOW with s the sum of c * log2(c) over the characters' counts c, so a
    step changes s by two terms only.
    """
    def weight(c: Column) -> Column:
        return F.when(c > 1, c * F.log2(c)).otherwise(0.0)

    def step(a: Column, entering: Column, leaving: Column) -> Column:
        """Count the character at `entering` in, and the one at `leaving` (0: none) out."""
        more, less = F.get(a["counts"], entering - 1), F.get(a["counts"], leaving - 1)
        change = F.when(entering == leaving, 0.0).otherwise(
            weight(more + 1) - weight(more) + F.coalesce(weight(less - 1) - weight(less), F.lit(0.0)))
        s = a["s"] + change
        counts = F.transform(a["counts"], lambda c, k: c + (k == entering - 1).cast("int") - (k == leaving - 1).cast("int"))
        n = a["n"] + 1
        return F.struct(counts.alias("counts"), s.alias("s"), n.alias("n"), F.when(n >= WINDOW, F.least(a["best"], s)).otherwise(a["best"]).alias("best"))

    def of(letters: Column) -> Column:
        kinds = F.array_distinct(letters)
        places = F.transform(letters, lambda x: F.array_position(kinds, x).cast("int"))
        before = F.concat(F.array_repeat(F.lit(0), WINDOW), places)
        moves = F.zip_with(places, F.slice(before, F.lit(1), F.size(places)), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
        start = F.struct(F.transform(kinds, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("s"), F.lit(0).alias("n"), F.lit(1e9).alias("best"))
        return F.aggregate(moves, start, lambda a, m: step(a, m["x"], m["y"]), lambda a: F.log2(F.lit(float(WINDOW))) - a["best"] / WINDOW)

    # The characters are bound to a name, or every use would split the text again.
    return F.get(F.transform(F.array(F.split(text, "")), of), 0)
