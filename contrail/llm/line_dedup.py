"""Remove boilerplate lines: lines that many distinct sites carry.

How many sites a line appears on is first estimated: a HyperLogLog sketch of the sites per line
hash, built within each task and merged by aggregation, so that a line that a third of all
documents carry moves one small sketch per task.  Lines whose estimate is too near the threshold to trust are
counted exactly.

Such lines also come from documents that many sites copy.  A copied line has the same lines around it
wherever it stands, boilerplate has many different ones.  A document that consists mostly of copied lines is
left whole, for near-duplicate removal to judge; from all others boilerplate goes, however much of them it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.sources import read_table
from contrail.operators.lookups import bounded_broadcast
from contrail.session import shared_dir

#: Distinct sites from which on a line is boilerplate.
MIN_SITES = 10
#: A document with a larger share of its characters in copied lines, in percent, is a copy.
MAX_COPIED_PERCENT = 50
#: A line is copied if, on either side, it has at most so many different neighbours per 100 times that it appears.
MAX_NEIGHBOURS_PERCENT = 33
#: Sketches of 2**11 registers have a standard error of 2.3 %; estimates within four of them are counted exactly.
SKETCH_BITS = 11
SKETCH_ERROR = 0.1


def boilerplate_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """(line_hash): the lines that appear on `min_sites` or more distinct sites; rows without a site don't count.

    Lines are told apart without the white space around them; blank ones are no lines.
    """
    lines = docs.select(F.col(site).cast("string").alias("site"), F.explode(F.split("text", "\n")).alias("line"))
    hashed = lines.where("site IS NOT NULL").select("site", _key(F.col("line")).alias("line_hash")).where("line_hash IS NOT NULL")
    spread = (hashed.groupBy("line_hash").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), F.count("*").alias("times"))
              .where(F.col("times") >= min_sites).select("line_hash", F.hll_sketch_estimate("sites").alias("estimate"))
              .where(F.col("estimate") >= min_sites * (1 - SKETCH_ERROR)).checkpoint(eager=True))
    sure = F.col("estimate") > min_sites * (1 + SKETCH_ERROR)
    # The pairs of line and site are made distinct before they are counted, so a frequent line isn't one task's work.
    near = bounded_broadcast(spread.where(~sure).select("line_hash"))
    exact = (hashed.join(near, "line_hash", "left_semi").distinct()
             .groupBy("line_hash").count().where(F.col("count") >= min_sites).select("line_hash"))
    return spread.where(sure).select("line_hash").unionByName(exact)


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """All documents with their columns, `text` without boilerplate lines; and `removed_lines`, how many went.

    `docs` has a unique `doc_id` and `text`.  Null and empty texts stay as they are.
    """
    shared_dir(docs.sparkSession)
    bad = bounded_broadcast(boilerplate_lines(docs, site, min_sites).checkpoint(eager=True))
    keyed = docs.select("doc_id", F.char_length("text").alias("length"), F.filter(F.transform(F.split("text", "\n"), lambda x: F.struct(
        _key(x).alias("line_hash"), (F.char_length(x) + 1).alias("characters"))), lambda x: x["line_hash"].isNotNull()).alias("lines"))
    placed = keyed.select("doc_id", "length", F.explode(F.transform("lines", lambda x, i: F.struct(
        x["line_hash"].alias("line_hash"), x["characters"].alias("characters"),
        F.coalesce(F.get("lines", i - 1)["line_hash"], F.lit(0)).alias("before"),
        F.coalesce(F.get("lines", i + 1)["line_hash"], F.lit(0)).alias("after")))).alias("at")).select("doc_id", "length", "at.*")
    found = placed.join(bad, "line_hash").checkpoint(eager=True)
    neighbours = F.greatest(*(F.hll_sketch_estimate(F.hll_sketch_agg(side, SKETCH_BITS)) for side in ("before", "after")))
    copied = bounded_broadcast(found.groupBy("line_hash").agg((100 * neighbours <= MAX_NEIGHBOURS_PERCENT * F.count("*")).alias("copied"))
                               .where("copied").checkpoint(eager=True))
    going = (found.join(copied, "line_hash", "left").groupBy("doc_id")
             .agg(F.collect_set("line_hash").alias("_going"), F.count("*").cast("int").alias("_lines"),
                  F.sum(F.when(F.col("copied"), F.col("characters")).otherwise(0)).alias("characters"), F.first("length").alias("length"))
             .where(100 * F.col("characters") <= MAX_COPIED_PERCENT * F.col("length")).select("doc_id", "_going", "_lines"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.coalesce(F.array_contains(going["_going"], _key(x)), F.lit(False))), "\n")
    others = [docs[c] for c in docs.columns if c not in ("text", "removed_lines")]
    cleaned = docs.join(going, "doc_id", "left").select(
        *others, F.when(going["_going"].isNull(), docs["text"]).otherwise(kept).alias("text"),
        F.coalesce(going["_lines"], F.lit(0)).alias("removed_lines"))
    return cleaned.select(*(c for c in docs.columns if c != "removed_lines"), "removed_lines")


def clean_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without its boilerplate lines."""
    return remove_boilerplate(read_table(spark, source_dir, "documents")).select("doc_id", "removed_lines", "text")


def _key(line):
    """The hash of a line; null for a blank one."""
    text = F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    return F.when(text != "", F.xxhash64(text))
