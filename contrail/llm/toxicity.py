"""Toxicity of documents from scores of their sentences, learned from document labels alone.

A document is toxic when at least one of its sentences is, so the model is a multiple-instance
one: a logistic score per sentence from the words in it, combined by noisy-or,
1 - product(1 - sentence score).  Training maximises the likelihood of the documents' labels;
no sentence is ever labelled, yet the trained sentence scores say where a document offends.

The model is fitted on a bounded sample of labelled documents (their words as numbers), and
then scores every document in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.sources import read_table
from contrail.llm.words import PUNCTUATION, Words, characters_before, read_words

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 12_000
#: How surely a word must go with one label to have a weight, as a likelihood ratio (chi-squared with one degree of
#: freedom; 20 is one chance in 100,000).  Most words only add noise to the sentences that they stand in.
WORD_EVIDENCE = 20.0
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def score_toxicity(docs: DataFrame, labels: DataFrame, usable, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(doc_id, score, sentences) for every document: its chance to be toxic, and its sentences that score 0.5 or more.

    `docs` has `doc_id` and `text`; `labels` has `doc_id` and `toxic` (0 or 1; rows with null are left out), of which those where
    the column `usable` holds are learned from.  Other columns are ignored.  Sentences end at `.`, `!`, `?` or a line
    end and are given with their first character and the one after their last word, from 0.  A
    null or empty text scores as a text of one empty sentence.
    """
    docs = docs.select("doc_id", "text")
    known = labels.where(usable).where("toxic IN (0, 1) AND doc_id IS NOT NULL").select(
        F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(training_documents)
    rows = (docs.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("text", "toxic")
            .mapInArrow(_training_rows, "toxic int, words binary, sentences binary").toArrow())
    model = docs.sparkSession.sparkContext.broadcast(SentenceModel.fit(rows))
    return docs.mapInArrow(lambda batches: _score(batches, model.value),
                           "doc_id long, score double, sentences array<struct<start: int, end: int, score: double>>")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def _sentences(found: Words) -> np.ndarray:
    """The sentence of each word: numbers that grow, also from one text to the next."""
    ends = np.concatenate([[0], np.cumsum(_ENDS[found.data])])[found.start] + found.text_of_word()
    return np.cumsum(np.diff(ends, prepend=ends[:1]) != 0)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each document's sentences."""
    for batch in batches:
        words, sentences = [], []
        for _, _, found in read_words(batch["text"], lower=True, separators=PUNCTUATION):
            place = _sentences(found).astype(np.int32)
            for a, b in zip(found.first, found.first[1:]):
                words.append((found.hash[a:b] >> np.uint64(32)).astype(np.uint32).tobytes())
                sentences.append(place[a:b].tobytes())
        yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(words, pa.binary()), pa.array(sentences, pa.binary())],
                                         ["toxic", "words", "sentences"])


def _noisy_or(logits: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log(1 - score) of documents whose sentences begin at `first`; each has one at least."""
    return np.add.reduceat(-np.logaddexp(0, logits), first) if len(first) else np.zeros(0)


def _telling_words(words: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The words that stand in more or fewer toxic documents than chance explains, sorted."""
    distinct = [np.unique(x) for x in words]
    every, which = np.unique(np.concatenate(distinct), return_inverse=True)
    label = np.repeat(toxic, [len(x) for x in distinct])
    totals = np.array([(1 - toxic).sum(), toxic.sum()])
    have = np.stack([np.bincount(which, weights=1 - label), np.bincount(which, weights=label)])
    cells = np.stack([have, totals[:, None] - have])  # with and without the word, by label
    expected = cells.sum(axis=1, keepdims=True) * totals[None, :, None] / len(toxic)
    evidence = 2 * np.where(cells > 0, cells * np.log(np.maximum(cells, 1e-9) / np.maximum(expected, 1e-9)), 0).sum(axis=(0, 1))
    return every[evidence >= WORD_EVIDENCE]


class SentenceModel:
    """Weights of words, known by the first half of their hashes, and of being a sentence at all."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, bias: float):
        self.words, self.weights, self.bias = words, weights, bias

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes))
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, self.weights[place], 0.0)

    @classmethod
    def fit(cls, rows: pa.Table, rounds: int = 250, rate: float = 0.1, penalty: float = 3e-5) -> SentenceModel:
        """Maximise the likelihood of the labels by full-batch gradient steps (Adam) with a penalty on large weights."""
        toxic = rows["toxic"].to_numpy().astype(float)
        if not len(toxic) or toxic.min() == toxic.max():  # nothing to tell apart
            return cls(np.zeros(0, np.uint32), np.zeros(0), 5.0 if len(toxic) and toxic[0] else -5.0)
        rows = rows.group_by(["words", "sentences"]).aggregate([("toxic", "max")]).rename_columns(["words", "sentences", "toxic"])  # copies count once
        toxic = rows["toxic"].to_numpy().astype(float)
        words = [np.frombuffer(x.as_py(), np.uint32) for x in rows["words"]]
        places = [np.frombuffer(x.as_py(), np.int32) for x in rows["sentences"]]
        known = _telling_words(words, toxic)
        feature, sentence, first, n = [], [], [], 0
        for own, place in zip(words, places):
            first.append(n)
            at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
            place = place - place[0] if len(place) else place
            use = known[at] == own if len(known) else np.zeros(len(own), bool)
            pairs = np.unique((place[use].astype(np.int64) << 32) | at[use])  # a word counts once per sentence
            feature.append(pairs & 0xFFFFFFFF)
            sentence.append(n + (pairs >> 32))
            n += int(place[-1]) + 1 if len(place) else 1
        feature, sentence, first = np.concatenate(feature), np.concatenate(sentence), np.array(first)
        document = np.repeat(np.arange(len(first)), np.diff(first, append=n))

        values = np.zeros(len(known) + 1)
        values[-1] = -4.0  # the bias
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, rounds + 1):
            logits = np.bincount(sentence, weights=values[feature], minlength=n) + values[-1]
            score = np.maximum(-np.expm1(_noisy_or(logits, first)), 1e-12)
            pull = (1 - toxic / score)[document] / (1 + np.exp(-logits)) / len(toxic)
            slope = np.append(np.bincount(feature, weights=pull[sentence], minlength=len(known)), pull.sum())
            slope[:-1] += penalty * values[:-1]
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
            values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return cls(known, values[:-1], float(values[-1]))


def _score(batches: Iterator[pa.RecordBatch], model: SentenceModel) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    for batch in batches:
        scores = np.full(len(batch), 1 / (1 + np.exp(-model.bias)))  # of texts without words
        located: list[list[dict]] = [[] for _ in range(len(batch))]
        for lo, _, found in read_words(batch["text"], lower=True, separators=PUNCTUATION):
            if not len(found.hash):
                continue
            sentence, text = _sentences(found), found.text_of_word()
            # A word counts once per sentence, as in training.
            by = np.lexsort((found.hash, sentence))
            once = np.ones(len(by), bool)
            once[1:] = (np.diff(found.hash[by]) != 0) | (np.diff(sentence[by]) != 0)
            logits = np.bincount(sentence[by][once], weights=model.weigh(found.hash[by][once])) + model.bias
            begins = np.flatnonzero(np.diff(sentence, prepend=-1))
            first = np.flatnonzero(np.diff(text[begins], prepend=-1))
            scores[lo + text[begins][first]] = -np.expm1(_noisy_or(logits, first))
            toxic = np.flatnonzero(logits >= 0)
            if len(toxic):
                character = characters_before(found.data)
                starts = character[found.text_start]
                ends = np.append(begins[1:], len(sentence)) - 1
                for s in toxic:
                    doc = int(text[begins[s]])
                    located[lo + doc].append({"start": int(character[found.start[begins[s]]] - starts[doc]),
                                              "end": int(character[found.end[ends[s]]] - starts[doc]),
                                              "score": float(1 / (1 + np.exp(-logits[s])))})
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(scores), pa.array(located, kind)],
                                         ["doc_id", "score", "sentences"])
