"""Score text with a bigram language model kept as an Elias-Fano trie.

The chance of a word after another is taken from how often it followed, less a discount; what the discounts
save is given to all words by how frequent they are:

    P(w | u) = max(count(u, w) - D, 0) / count(u) + D * successors(u) / count(u) * P(w)

where successors(u) is how many different words followed u, and P(w) = (count(w) + 0.5) / N, smoothed.

Every word of the corpus has its own counts and successors, and no task holds them all.  Documents
are gathered into blocks, and the model is cut into parts that answer the blocks' questions:

1. Words are dealt to parts by ranges of their hashes.  A part adds up their counts and numbers them in this order.
2. Pairs are dealt by both words, so the successors of a very frequent word lie on all parts, and so do the words
   before it.  A part adds up what the blocks counted, makes a trie of the chances, and looks up what blocks ask.
3. The parts of words add up how many successors each word has in all tries.

A block sends a pair once, however frequent it is, and nothing to parts that it asks nothing, so rows grow with the text.

A trie has two levels, each a sorted sequence in Elias-Fano form, in a memory-mapped file: the
words u, and for each its successors w with an eight-bit code for the pair's chance.  Successors are made
increasing over the whole level by the position of their u, and are found by searching the range that
the pointers of u (Elias-Fano too) give.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.frequencies import gathered
from contrail.llm.sources import read_table
from contrail.llm.words import mix, read_words
from contrail.session import shared_dir

#: Taken from the count of every pair, and given to all words.
DISCOUNT = 0.75
#: Tokens of the corpus for each part of the model, about.
PART_TOKENS = 3_000_000
#: Tokens of a block, about.
BLOCK_TOKENS = 1_500_000
#: Stands for the end of a document in place of a word's hash, and as a word before for the start of one.
END = 0
_BLOCK = 1 << 14


def score_texts(docs: DataFrame, training: Column) -> tuple[DataFrame, int]:
    """Per document (doc_id, n_tokens, n_known, base_score, score), and the number of training tokens.

    `docs` has a unique `doc_id` and `text`; other columns are ignored.  Tokens are words, with A-Z read as a-z, and one end per document;
    a null or empty text is an end only.  The model learns from documents where `training` holds.  n_known counts the tokens that
    these have; base_score is the log10 probability by smoothed counts of single tokens, score the model's.
    """
    shared_dir(docs.sparkSession)
    own = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    size = BLOCK_TOKENS
    # Blocks are kept, since answers fit only the very block that asked.
    blocks = (own.mapInArrow(lambda batches: _gather_blocks(batches, size), "words binary, tokens binary, documents binary, training binary, n long, n_training long")
              .withColumn("block", F.monotonically_increasing_id()).checkpoint(eager=True))
    n, n_training = (x or 0 for x in blocks.agg(F.sum("n"), F.sum("n_training")).first())
    parts = 1 + n // PART_TOKENS
    words = (blocks.mapInArrow(lambda batches: _ask_words(batches, parts), "part int, block long, words binary, counts binary")
             .groupBy("part").applyInArrow(_number_words, "part int, block long, counts binary, ranks binary, distinct long").checkpoint(eager=True))
    distinct, most = (x or 0 for x in words.agg(F.sum("distinct"), F.max("distinct")).first())
    numbers, scale = Numbers(parts, max(most, 1)), chance_scale(n_training)
    texts = blocks.drop("words", "n", "n_training")  # answers tell all that is needed about the words
    pairs = (texts.groupBy("block").cogroup(words.groupBy("block"))
             .applyInArrow(lambda block, known: _ask_pairs(block, known, numbers), "part int, block long, pairs binary, counts binary, before binary")
             .groupBy("part").applyInArrow(lambda rows: _answer_pairs(rows, numbers, scale),
                                           "part int, block long, codes binary, parents binary, successors binary").checkpoint(eager=True))
    followed = pairs.where("parents IS NOT NULL").mapInArrow(
        lambda batches: _deal_successors(batches, numbers), "part int, ranks binary, successors binary")
    words = words.groupBy("part").cogroup(followed.groupBy("part")).applyInArrow(
        _add_successors, "part int, block long, counts binary, ranks binary, successors binary")
    answers = words.unionByName(pairs.select("part", "block", "codes"), allowMissingColumns=True)
    smoothed = n_training + 0.5 * (distinct + 1)
    scores = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda block, found: _score_block(block, found, numbers, scale, smoothed),
        "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scores, n_training


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores, tokens = score_texts(read_table(spark, source_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def chance_scale(tokens: int) -> np.ndarray:
    """The chances that the codes 0 to 255 stand for: none, and equal steps of the logarithm up to 1."""
    return np.append(0.0, np.logspace(np.log10((1 - DISCOUNT) / max(tokens, 1)), 0, 255))


def chances(pair: np.ndarray, before: np.ndarray, successors: np.ndarray, word: np.ndarray) -> np.ndarray:
    """P(w | u) from the pair's discounted chance, the count of u and its number of successors, and P(w)."""
    return pair + np.where(before > 0, DISCOUNT * successors / np.maximum(before, 1), 1.0) * word


def _gather_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Whole documents as positions in the sorted hashes of their distinct words."""
    def rows() -> Iterator[np.ndarray]:
        """Hash, document, training."""
        for batch in batches:
            ids, training = batch["doc_id"].to_numpy(), batch["training"].to_numpy(zero_copy_only=False)
            for lo, hi, found in read_words(batch["text"], lower=True):
                text = np.repeat(np.arange(lo, hi), np.diff(found.first) + 1)
                yield np.stack([np.insert(found.hash, found.first[1:], END), ids[text].astype(np.uint64), training[text].astype(np.uint64)], axis=1)

    for some in gathered(rows(), size):
        words, tokens = np.unique(some[:, 0], return_inverse=True)
        last = some[some[:, 0] == END]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([_pack(x)], pa.binary()) for x in (words, tokens.astype(np.uint32), last[:, 1].copy(), last[:, 2] > 0)),
             pa.array([len(some)]), pa.array([int(some[:, 2].sum())])], ["words", "tokens", "documents", "training", "n", "n_training"])


def _pack(values: np.ndarray) -> bytes:
    """The array compressed, its numbers' first bytes before all second ones, so that the mostly empty bytes lie together."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size // width).T).view(kind).reshape(-1)


class Block:
    """The tokens of some documents, as positions among their sorted distinct words, with the word before each."""

    def __init__(self, row: dict):
        self.tokens = _unpack(row["tokens"], np.uint32)
        self.documents = _unpack(row["documents"], np.int64)
        ends = np.flatnonzero(self.tokens == 0)  # no hash is below END
        self.document = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
        self.training = _unpack(row["training"], bool)[self.document]
        self.before = np.append(np.uint32(0), self.tokens[:-1])


class Numbers:
    """Every training word has a number, in the order of hashes: its part times the most words that a part has, plus its rank there.

    A pair is known within its part by the number of the first word and the rank of the second.  Both fit in 64 bits
    as long as the parts, times the square of the most words that one has, do: for corpora of many terabytes.
    """

    def __init__(self, parts: int, most: int):
        self.parts, self.most = parts, np.uint64(most)

    def of_pairs(self, block: Block, part: np.ndarray, counts: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """The block's distinct pairs of training words, by part and then sorted; given are each word's part, count and rank.

        Returns which tokens end such a pair, each one's pair, the pairs, the place of their first word in the block, and where each part begins.
        """
        known = (counts[block.tokens] > 0) & (counts[block.before] > 0)
        size = np.uint64(max(1, len(counts)))
        local, which = np.unique(block.before[known] * size + block.tokens[known], return_inverse=True)
        before, word = local // size, local % size
        number = (part * self.most + ranks)[before]
        pair_part = (part[word] + mix(number) % np.uint64(self.parts)) % np.uint64(self.parts)
        by = np.argsort(pair_part, kind="stable")  # within a part, pairs are in the order of their hashes already
        place = np.empty(len(by), np.int64)
        place[by] = np.arange(len(by))
        return known, place[which], (number * self.most + ranks[word])[by], before[by], _begins(pair_part[by], self.parts)


def word_parts(words: np.ndarray, parts: int) -> np.ndarray:
    """The part of the model that counts each word; larger hashes are in later parts."""
    return (words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _begins(part: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins in a sorted array of parts, and the end."""
    return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def _steps(values: np.ndarray) -> bytes:
    """Sorted values as steps, which compress well."""
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _sums(steps: bytes) -> np.ndarray:
    return np.cumsum(_unpack(steps, np.uint64), dtype=np.uint64)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_unpack(x, kind) for x in column.drop_null().to_pylist())])


def _split(values: np.ndarray, lengths: list[int]) -> pa.Array:
    return pa.array([_pack(x) for x in np.split(values, np.cumsum(lengths)[:-1])], pa.binary())


def _ask_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The distinct words of every block with their counts in its training documents, by part."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            block, words = Block(row), _unpack(row["words"], np.uint64)
            counts = np.bincount(block.tokens[block.training], minlength=len(words)).astype(np.uint32)
            cuts = _begins(word_parts(words, parts), parts)
            asked = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(asked.astype(np.int32)), pa.array([row["block"]] * len(asked), pa.int64()),
                 pa.array([_steps(words[cuts[p]:cuts[p + 1]]) for p in asked], pa.binary()),
                 pa.array([_pack(counts[cuts[p]:cuts[p + 1]]) for p in asked], pa.binary())], ["part", "block", "words", "counts"])


def _number_words(rows: pa.Table) -> pa.Table:
    """Counts over all blocks of the words that each block asked for, and their ranks among the part's training words; and once, how many these are."""
    asked = [_sums(x) for x in rows["words"].to_pylist()]
    lengths = [len(x) for x in asked]
    distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(place, weights=_joined(rows["counts"], np.uint32), minlength=len(distinct)).astype(np.int64)
    ranks = np.maximum(np.cumsum(counts > 0) - 1, 0).astype(np.uint64)
    own = np.split(ranks[place], np.cumsum(lengths)[:-1])
    return pa.table({"part": rows["part"], "block": rows["block"], "counts": _split(counts[place], lengths), "ranks": pa.array([_steps(x) for x in own], pa.binary()),
                     "distinct": [int((counts > 0).sum())] + [0] * (len(rows) - 1)})


def _about_words(answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The part, count and rank of each of a block's words, from the answers of the parts in order."""
    counts = [_unpack(x, np.int64) for x in answers["counts"].to_pylist()]
    return (np.repeat(answers["part"].to_numpy().astype(np.uint64), [len(x) for x in counts]), np.concatenate(counts),
            np.concatenate([_sums(x) for x in answers["ranks"].to_pylist()]))


def _ask_pairs(rows: pa.Table, known: pa.Table, numbers: Numbers) -> pa.Table:
    """The block's distinct pairs of training words, how often its training documents have them, and how often all have each first word, by part."""
    block = Block(rows.to_pylist()[0])
    part, counts, ranks = _about_words(known.sort_by("part"))
    tokens, which, pairs, before, cuts = numbers.of_pairs(block, part, counts, ranks)
    own = np.bincount(which[block.training[tokens]], minlength=len(pairs)).astype(np.uint32)
    asked = np.flatnonzero(np.diff(cuts))
    ranges = [slice(cuts[p], cuts[p + 1]) for p in asked]
    firsts = [before[r][np.diff(before[r].astype(np.int64), prepend=-1) != 0] for r in ranges]
    return pa.table({"part": pa.array(asked.astype(np.int32)), "block": pa.array([rows["block"][0].as_py()] * len(asked), pa.int64()),
                     "pairs": pa.array([_steps(pairs[r]) for r in ranges], pa.binary()), "counts": pa.array([_pack(own[r]) for r in ranges], pa.binary()),
                     "before": pa.array([_pack(counts[x]) for x in firsts], pa.binary())})


def _answer_pairs(rows: pa.Table, numbers: Numbers, scale: np.ndarray) -> pa.Table:
    """The codes of the chances that each block asked for, from the part's trie; and once, how many successors each word has there."""
    asked = [_sums(x) for x in rows["pairs"].to_pylist()]
    distinct, first, place = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    counts = np.bincount(place, weights=_joined(rows["counts"], np.uint32), minlength=len(distinct))
    before = np.concatenate([_unpack(x, np.int64)[np.cumsum(np.diff(own // numbers.most, prepend=np.uint64(1 << 63)) != 0) - 1]
                             for x, own in zip(rows["before"].to_pylist(), asked)])[first]
    seen = counts > 0
    with tempfile.TemporaryFile() as file:
        trie = PairTrie(file, distinct[seen], (counts[seen] - DISCOUNT) / before[seen], int(numbers.most), scale)
        codes = trie.look_up(distinct)
    parents, successors = np.unique(distinct[seen] // numbers.most, return_counts=True)
    rest = [None] * (len(rows) - 1)
    return pa.table({"part": rows["part"], "block": rows["block"], "codes": _split(codes[place], [len(x) for x in asked]),
                     "parents": pa.array([_steps(parents), *rest], pa.binary()),
                     "successors": pa.array([_pack(successors.astype(np.uint32)), *rest], pa.binary())})


def _deal_successors(batches: Iterator[pa.RecordBatch], numbers: Numbers) -> Iterator[pa.RecordBatch]:
    """How many successors the words have in one trie, by the part that counts the words."""
    for batch in batches:
        for row in batch.to_pylist():
            number, successors = _sums(row["parents"]), _unpack(row["successors"], np.uint32)
            part = number // numbers.most
            cuts = _begins(part, numbers.parts)
            ranges = [(p, slice(cuts[p], cuts[p + 1])) for p in np.flatnonzero(np.diff(cuts))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in ranges], pa.int32()), pa.array([_steps(number[r] % numbers.most) for _, r in ranges], pa.binary()),
                 pa.array([_pack(successors[r]) for _, r in ranges], pa.binary())], ["part", "ranks", "successors"])


def _add_successors(words: pa.Table, followed: pa.Table) -> pa.Table:
    """What was answered about words, with their numbers of successors over all tries."""
    ranks = [_sums(x) for x in words["ranks"].to_pylist()]
    size = 1 + max((int(x[-1]) for x in ranks), default=0)
    at = np.concatenate([np.zeros(0, np.uint64), *(_sums(x) for x in followed["ranks"].to_pylist())]).astype(np.int64)
    total = np.bincount(at, weights=_joined(followed["successors"], np.uint32), minlength=size).astype(np.int64)
    return words.select(["part", "block", "counts", "ranks"]).append_column("successors", pa.array([_pack(total[x]) for x in ranks], pa.binary()))


def _score_block(rows: pa.Table, answers: pa.Table, numbers: Numbers, scale: np.ndarray, smoothed: float) -> pa.Table:
    """The scores of a block's documents."""
    block, answers = Block(rows.to_pylist()[0]), answers.sort_by("part")
    words = answers.filter(pc.is_valid(answers["counts"]))
    part, counts, ranks = _about_words(words)
    successors = _joined(words["successors"], np.int64)

    def per_document(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(block.document, weights=values, minlength=len(block.documents))

    tokens, which, *_ = numbers.of_pairs(block, part, counts, ranks)
    pair = np.zeros(len(block.tokens))
    pair[tokens] = scale[_joined(answers["codes"], np.uint8)][which]
    word = (counts[block.tokens] + 0.5) / smoothed
    return pa.table({"doc_id": block.documents, "n_tokens": per_document(), "n_known": per_document(counts[block.tokens] > 0).astype(np.int64),
                     "base_score": per_document(np.log10(word)),
                     "score": per_document(np.log10(chances(pair, counts[block.before], successors[block.before], word)))})


class EliasFano:
    """A sorted sequence of numbers in about 2 + log2(largest / length) bits each, in a memory-mapped file.

    The low bits of each number stand side by side (in whole bytes); the high part is a bit vector with a one
    per number, after as many zeros as its high part is large.  Every _BLOCK numbers, where the bits go on is noted.
    """

    def __init__(self, file, values: np.ndarray):
        n = len(values)
        self.length = n
        width = int(values[-1]) // n if n else 0
        self.low_bytes = min(7, max(0, width.bit_length() - 1) // 8)
        self.low_bits = np.uint64(8 * self.low_bytes)
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :self.low_bytes]
        ones = (values >> self.low_bits).astype(np.int64) + np.arange(n)
        self.low = _mapped(file, np.ascontiguousarray(low))
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, bool)
        bits[ones] = True
        self.bits = _mapped(file, np.packbits(bits))
        self.begins = np.append(ones[::_BLOCK], len(bits))
        self.firsts = values[::_BLOCK].copy()

    def block(self, b: int) -> np.ndarray:
        """The numbers from b * _BLOCK on, decoded."""
        begin, end = int(self.begins[b]), int(self.begins[b + 1])
        ones = np.flatnonzero(np.unpackbits(self.bits[begin // 8:-(-end // 8)])[begin % 8:][:end - begin]) + begin
        at = b * _BLOCK
        values = np.zeros((len(ones), 8), np.uint8)
        values[:, :self.low_bytes] = self.low[at:at + len(ones)]
        return values.view("<u8")[:, 0] + ((ones - at - np.arange(len(ones))).astype(np.uint64) << self.low_bits)

    def successors(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of the sorted `wanted`, the position of the first number that is no smaller, and whether it is equal."""
        place, equal = np.full(len(wanted), self.length), np.zeros(len(wanted), bool)
        cuts = np.append(np.searchsorted(wanted, self.firsts), len(wanted))
        place[:cuts[0]] = 0
        for b in np.flatnonzero(np.diff(cuts)):
            values, own = self.block(b), wanted[cuts[b]:cuts[b + 1]]
            at = np.searchsorted(values, own)
            place[cuts[b]:cuts[b + 1]] = b * _BLOCK + at
            equal[cuts[b]:cuts[b + 1]] = values[np.minimum(at, len(values) - 1)] == own
        return place, equal

    def get(self, places: np.ndarray) -> np.ndarray:
        """The numbers at sorted places."""
        out = np.zeros(len(places), np.uint64)
        cuts = np.searchsorted(places, np.arange(len(self.firsts) + 1) * _BLOCK)
        for b in np.flatnonzero(np.diff(cuts)):
            out[cuts[b]:cuts[b + 1]] = self.block(b)[places[cuts[b]:cuts[b + 1]] - b * _BLOCK]
        return out


def _mapped(file, values: np.ndarray) -> np.ndarray:
    """The array, written to the end of the file and mapped from there."""
    if not values.size:
        return values
    at = file.seek(0, 2)
    file.write(values.tobytes())
    file.flush()
    return np.memmap(file, values.dtype, "r", at, values.shape)


class PairTrie:
    """Words, and under each its successors with coded chances."""

    def __init__(self, file, pairs: np.ndarray, chance: np.ndarray, span: int, scale: np.ndarray):
        """`pairs` are sorted, each the number of a word times `span` plus that of its successor, which is below `span`; no chance is 0."""
        self.span = np.uint64(span)
        before, word = pairs // self.span, pairs % self.span
        first = np.flatnonzero(np.diff(before, prepend=before[:1] + np.uint64(1)))
        self.words = EliasFano(file, before[first])
        self.pointers = EliasFano(file, np.append(first, len(pairs)).astype(np.uint64))
        parent = np.repeat(np.arange(len(first)), np.diff(first, append=len(pairs))).astype(np.uint64)
        self.successors = EliasFano(file, parent * self.span + word)
        # The nearest code by logarithm.
        self.codes = _mapped(file, (1 + np.searchsorted(np.sqrt(scale[1:-1] * scale[2:]), chance)).astype(np.uint8))

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The code of each of the sorted pairs; 0 for those that the trie lacks."""
        out = np.zeros(len(pairs), np.uint8)
        before, start = np.unique(pairs // self.span, return_index=True)
        parent, known = self.words.successors(before)
        count = np.diff(start, append=len(pairs))
        place = np.flatnonzero(np.repeat(known, count))
        if len(place):
            # Within the range of its parent a successor is found by its number relative to the parent's.
            own = np.repeat(parent[known], count[known]).astype(np.uint64)
            at, equal = self.successors.successors(own * self.span + pairs[place] % self.span)
            ends = np.repeat(self.pointers.get(parent[known] + 1), count[known])
            equal &= at < ends.astype(np.int64)
            out[place[equal]] = self.codes[at[equal]]
        return out
