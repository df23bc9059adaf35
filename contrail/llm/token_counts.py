"""Token counts of a document's fields and sections, from encoding the whole document once.

Tokenising parts on their own gives other tokens than tokenising the document, because tokens
cross the borders between parts.  Here the fields are joined into one text and encoded once;
the tokens' character spans are then joined with the sections' spans, both in order, by
position.  A token that crosses a border is allocated by an explicit rule, so that the counts of
a document's sections always add up to the tokens of the whole document.

One pass, one row per section, no shuffle: a document's size sets the work of its own row only.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.sources import read_table
from contrail.llm.words import characters_before, slices, text_bytes

#: How the byte-level vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: first: to the section of the token's first character; largest: to the section with most of its characters (the
#: earlier of equal ones); shared: to each section by its part of the characters.
RULES = ("first", "largest", "shared")


def section_tokens(docs: DataFrame, ranks: bytes, fields: Sequence[str] = ("text",), rule: str = "first") -> DataFrame:
    """(doc_id, field, section, start, end, n_tokens) for every section of every document.

    The text columns `fields` are joined by a line feed each (null: empty).  Sections are a field's lines; a line feed
    belongs to the line that it ends.  `field` and `section` count from 0; `start` and `end` are character positions in
    the joined text.  An empty document has one empty section without tokens.  `ranks` is the content of a
    vocabulary file of ranked byte strings.  Columns other than doc_id and `fields` are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    joined = docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string").alias(f"f{i}") for i, c in enumerate(fields)))
    return joined.mapInArrow(lambda batches: _count(batches, shared.value, rule),
                             "doc_id long, field int, section int, start int, end int, n_tokens double")


def document_section_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every line of every document, by the public 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return section_tokens(read_table(spark, source_dir, "documents"), file.read())


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer, and the bytes in each token."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    lengths[list(table.values())] = [len(x) for x in table]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def _count(batches: Iterator[pa.RecordBatch], ranks: bytes, rule: str) -> Iterator[pa.RecordBatch]:
    encoding, lengths = _encoding(ranks)
    for batch in batches:
        fields = [batch.column(i).fill_null("").cast(pa.large_string()) for i in range(1, batch.num_columns)]
        texts = pc.binary_join_element_wise(*fields, pa.scalar("\n", pa.large_string())) if len(fields) > 1 else fields[0]
        field_bytes = np.stack([pc.binary_length(x).to_numpy(zero_copy_only=False) for x in fields]) + 1
        data, offsets = text_bytes(texts)
        for lo, hi in slices(offsets):
            own = data[offsets[lo]:offsets[hi]]
            starts = offsets[lo:hi] - offsets[lo]
            tokens = [encoding.encode_to_numpy(x) for x in texts.slice(lo, hi - lo).to_pylist()]
            token_end = np.cumsum(lengths[np.concatenate(tokens)])  # tokens cover every byte of the slice
            # Sections begin at each text and after each line feed inside it.
            text_end = offsets[lo + 1:hi + 1] - offsets[lo]
            after = np.setdiff1d(np.flatnonzero(own == 10) + 1, text_end)
            begin = np.concatenate([starts, after])
            order = np.argsort(begin, kind="stable")
            begin = begin[order]
            text = np.concatenate([np.arange(hi - lo), np.searchsorted(starts, after, "right") - 1])[order]
            end = np.append(begin[1:], len(own))
            character = characters_before(own)
            counts = _allocate(character[np.concatenate([[0], token_end])], character[begin], character[end], rule,
                               np.concatenate([[0], token_end]), begin)
            relative = begin - starts[text]
            edges = np.cumsum(field_bytes[:, lo:hi], axis=0)
            field = (relative >= edges[:-1, text]).sum(axis=0)
            first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(field, prepend=0) != 0))
            place = np.arange(len(begin)) - np.repeat(first, np.diff(first, append=len(begin)))
            base = character[starts][text]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(lo + text)), pa.array(field.astype(np.int32)), pa.array(place.astype(np.int32)),
                 pa.array((character[begin] - base).astype(np.int32)), pa.array((character[end] - base).astype(np.int32)), pa.array(counts)],
                ["doc_id", "field", "section", "start", "end", "n_tokens"])


def _allocate(edge: np.ndarray, begin: np.ndarray, end: np.ndarray, rule: str, edge_byte: np.ndarray, begin_byte: np.ndarray) -> np.ndarray:
    """Tokens per section: an interval join of two ordered lists of spans that cover the same text.

    Token i spans edge[i] to edge[i + 1] in characters, section j begin[j] to end[j].  A token that holds only a part of
    a character counts with its first byte.
    """
    sections = len(begin)
    first = np.searchsorted(begin_byte, edge_byte[:-1], "right") - 1
    if rule == "first" or not len(first):
        return np.bincount(first, minlength=sections).astype(float)
    last = np.searchsorted(begin_byte, edge_byte[1:] - 1, "right") - 1
    inside = first == last
    counts = np.bincount(first[inside], minlength=sections).astype(float)
    for i in np.flatnonzero(~inside):
        j = np.arange(first[i], last[i] + 1)
        part = np.minimum(end[j], edge[i + 1]) - np.maximum(begin[j], edge[i])
        if rule == "largest":
            counts[j[np.argmax(part)]] += 1
        else:
            counts[j] += part / part.sum()
    return counts
