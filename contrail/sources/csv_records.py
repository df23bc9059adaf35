"""CSV records of text files whose quoted values may hold line breaks.

Spark deals out a large file in splits, and reads each by lines.  Whether a line begins inside a quoted value depends on all
lines before it, but a line can only do one of four things to that state: keep it, turn it round, or
end inside or outside quotes whatever came before.  Such steps combine, so every split is reduced to a single one; carried on
from split to split, they tell where each begins.  Nobody reads a whole file, and files without a broken line skip all this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.lookups import bounded_broadcast
from contrail.session import shared_dir

# A quoted value up to its closing quote; two quotes inside stand for one.
_TO_QUOTE = r'[^"]*+(?:""[^"]*+)*+'
# Complete fields, then one whose quote is not closed.  A quote inside a field that doesn't begin with one is plain text.
_OPEN_END = rf'(?:(?:"{_TO_QUOTE}"[^,]*+|[^",][^,]*+|),)*+"{_TO_QUOTE}\z'
_OPENS = rf"^{_OPEN_END}"
_STAYS = rf'^{_TO_QUOTE}(?:\z|"[^,]*+,{_OPEN_END})'


def text_lines(files: DataFrame) -> DataFrame:
    """Lines of text files (read with line separator \\n, at once or as a stream), with the file and file split they come from."""
    return files.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("source_file"),
                        F.col("_metadata.file_block_start").alias("block"))


def csv_records(lines: DataFrame) -> DataFrame:
    """(path, source_file, line_no, value) of every record in `text_lines`; blank lines between records are none.

    line_no is 1 plus the number of line feeds before the record in its file.  A quote that is never
    closed takes the rest of its file into its record.
    """
    shared_dir(lines.sparkSession)
    quoted = F.contains("value", F.lit('"'))
    raw = lines.select("*", F.monotonically_increasing_id().alias("rid"), (quoted & F.col("value").rlike(_OPENS)).alias("opens")).checkpoint(eager=True)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (raw.groupBy("path", "block").agg(F.min("rid").alias("first"), F.count("*").alias("n"), F.bool_or("opens").alias("opens"))
              .select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"),
                      F.bool_or("opens").over(Window.partitionBy("path")).alias("broken")).checkpoint(eager=True))
    numbered = raw.join(bounded_broadcast(splits), ["path", "block"]).withColumn("line_no", F.col("rid") + F.col("shift"))
    records = numbered.where(~F.col("broken"))
    if splits.agg(F.bool_or("broken")).first()[0]:
        records = records.select("path", "source_file", "line_no", "value").unionByName(_joined(numbered.where("broken")))
    return (records.where(F.trim(F.translate("value", "\r", "")) != "")
            .select("path", "source_file", "line_no", F.regexp_replace("value", r"\r\z", "").alias("value")))


def _begin(rows: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Add whether each row begins inside quotes if its group begins outside (`if_out`) or inside them (`if_in`).

    Rows say how they end if they begin outside quotes (`opens`) and inside (`stays`).
    """
    window = Window.partitionBy(*by).orderBy(order)
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.col("opens") & ~F.col("stays")
    rows = rows.withColumn("turns", F.sum(turns.cast("int")).over(window.rowsBetween(Window.unboundedPreceding, 0)))
    fixed = F.last(F.when(F.col("opens") == F.col("stays"), F.struct("opens", "turns")), ignorenulls=True).over(before)
    rows = rows.withColumns({"fixed": fixed, "turned": F.coalesce(F.max("turns").over(before), F.lit(0))})
    odd = (F.col("turned") - F.coalesce("fixed.turns", F.lit(0))) % 2 == 1
    return rows.withColumns({name: F.coalesce("fixed.opens", F.lit(start)) != odd for name, start in (("if_out", False), ("if_in", True))}
                            ).drop("turns", "fixed", "turned")


def _joined(lines: DataFrame) -> DataFrame:
    """Records of files in which some line ends inside quotes."""
    lines = lines.withColumn("stays", ~F.contains("value", F.lit('"')) | F.col("value").rlike(_STAYS))
    so_far = Window.partitionBy("path", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    kinds = ("out", "in")
    marked = _begin(lines, ["path", "block"], "line_no").withColumns(
        {f"record_{k}": F.max(F.when(~F.col(f"if_{k}"), F.col("line_no"))).over(so_far) for k in kinds}).checkpoint(eager=True)
    ends = {k: F.max_by(F.when(F.col(f"if_{k}"), F.col("stays")).otherwise(F.col("opens")), "line_no") for k in kinds}
    splits = marked.groupBy("path", "block").agg(ends["out"].alias("opens"), ends["in"].alias("stays"), *(F.max(f"record_{k}").alias(f"last_{k}") for k in kinds))
    # A file begins outside quotes.
    starts = _begin(splits, ["path"], "block").withColumn("last", F.when(F.col("if_out"), F.col("last_in")).otherwise(F.col("last_out")))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("path", "block", F.col("if_out").alias("inside"), F.max("last").over(earlier).alias("last")).checkpoint(eager=True)

    def own(name: str):
        return F.when(F.col("inside"), F.col(f"{name}_in")).otherwise(F.col(f"{name}_out"))

    placed = marked.join(bounded_broadcast(starts), ["path", "block"]).select(
        "path", "source_file", "line_no", "value", "opens", own("if").alias("continues"), F.coalesce(own("record"), "last").alias("record"))
    whole = ~F.col("continues") & ~F.col("opens")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    broken = placed.where(~whole).groupBy("path", "source_file", F.col("record").alias("line_no")).agg(F.array_join(parts["value"], "\n").alias("value"))
    return placed.where(whole).select("path", "source_file", "line_no", "value").unionByName(broken)
