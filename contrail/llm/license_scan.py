"""Find licences in documents: phrases that name one, and passages taken from licence texts.

The texts that licences are known by (one file per licence in the folder `licenses`, one paragraph per template) form a
generalised suffix automaton over their words.  Run over a document, it gives for every word the longest
stretch ending there that also stands in some template.  Long stretches are chained where they follow each other in the same
template, so that a changed name or an inserted word doesn't hide a licence.  A chain that covers most of its template is a span.

A document's words only enter the automaton where several in a row are pairs of neighbours in some template, since no other place can
hold a long stretch.  Everything about a document is settled in one task and one pass over its text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.sources import read_table
from contrail.llm.words import PUNCTUATION, read_words

#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Words of a stretch at least, and words of the document between two stretches of a chain at most.
STRETCH = 4
GAP = 30
#: Share of its template's words that a span covers at least.
COVERED = 0.8

_SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])


def license_texts() -> dict[str, list[str]]:
    """The templates of each licence that comes with this package."""
    files = (resources.files("contrail.llm") / "licenses").iterdir()
    return {f.name.removesuffix(".txt"): f.read_text("utf-8").split("\n\n") for f in sorted(files, key=lambda f: f.name)}


def find_licenses(docs: DataFrame, texts: Mapping[str, Sequence[str]] | None = None, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """(doc_id, n_words, named, spans, score) for every document.

    `docs` has `doc_id` and `text`; other columns are ignored.  Words are letters, digits and all characters beyond ASCII, in
    any case; null texts have none.  `named` lists where a phrase stands, `spans` where a template does, both with label, first
    word, word after the last and share of the template covered.  Spans don't overlap: of several that do, the
    one with most words of its template stays.  `score` is the largest share of a template that any chain covers, 0 without one.
    """
    scan = Templates(license_texts() if texts is None else texts, phrases)
    found = "array<struct<label: string, start: long, end: long, covered: double>>"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _scan(batches, scan), f"doc_id long, n_words long, named {found}, spans {found}, score double")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences of every document: those named by a phrase, and all."""
    found = find_licenses(read_table(spark, source_dir, "documents"))

    def labels(*spans: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(s)["label"] for s in spans)))), ",")

    starts = F.col("named")["start"]
    return found.select("doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels("named").alias("base_labels"), labels("named", "spans").alias("labels"), "score")


def _word_hashes(texts: Sequence[str]) -> Iterator[np.ndarray]:
    for _, _, found in read_words(pa.array(texts), lower=True, separators=PUNCTUATION):
        yield from np.split(found.hash, found.first[1:-1])


class Templates:
    """Licence templates and phrases by number of word, and the automaton of the templates."""

    def __init__(self, texts: Mapping[str, Sequence[str]], phrases: Mapping[str, str]):
        self.labels = [label for label, own in texts.items() for _ in own]
        hashes = list(_word_hashes([t for own in texts.values() for t in own])) if self.labels else []
        named = list(_word_hashes(list(phrases))) if phrases else []
        self.words = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes, *named]))
        numbers = [np.searchsorted(self.words, h) for h in hashes]
        self.phrases = [(np.searchsorted(self.words, h), label) for h, label in zip(named, phrases.values())]
        self.lengths = [len(n) for n in numbers]
        self.pairs = np.zeros((len(self.words) + 1,) * 2, bool)  # the last number stands for all other words
        for n in numbers:
            self.pairs[n[:-1], n[1:]] = True
        self.automaton = SuffixAutomaton([n.tolist() for n in numbers])

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, the highest for words that no template has."""
        at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        return np.where(self.words[at] == hashes, at, len(self.words)) if len(self.words) else np.zeros(len(hashes), int)


class SuffixAutomaton:
    """All stretches of some sequences; `places` holds, for each state, where in the sequences its stretches end."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.sequences = [list(s) for s in sequences]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[list[tuple[int, int]]] = [[]]
        for s, sequence in enumerate(sequences):
            state = 0
            for end, word in enumerate(sequence, 1):
                state = self._extend(state, word)
                self.places[state].append((s, end))
        for state in sorted(range(1, len(self.next)), key=lambda x: -self.length[x]):
            if self.length[self.link[state]] >= STRETCH:
                self.places[self.link[state]] += self.places[state]

    def _state(self, length: int, like: int | None = None) -> int:
        self.next.append({} if like is None else dict(self.next[like]))
        self.link.append(0 if like is None else self.link[like])
        self.length.append(length)
        self.places.append([])
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of everything seen so far in this sequence, and `word`."""
        if word in self.next[last]:
            return self._of_length(last, word)
        new = self._state(self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        self.link[new] = 0 if last < 0 else self._of_length(last, word)
        return new

    def _of_length(self, state: int, word: int) -> int:
        """The state after `word` whose longest stretch is one word longer than that of `state`, split off if need be."""
        after = self.next[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        own = self._state(self.length[state] + 1, like=after)
        self.link[after] = own
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def stretches(self, words: Sequence[int]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        """(end, length, places) of the stretches of at least STRETCH words that stand in `words` too.

        They are the longest ones for their places: neither the word before nor the one after could be added.
        """
        state = length = 0
        for end, word in enumerate([*words, None]):
            known: set[tuple[int, int]] = set()
            shorter, size = state, length
            while size >= STRETCH:  # the longest stretch that ends here, then the places that only have less of it
                new = set(self.places[shorter]) - known
                if stopped := [(s, at) for s, at in new if self.sequences[s][at:at + 1] != [word]]:
                    yield end, size, stopped
                known |= new
                shorter = self.link[shorter]
                size = self.length[shorter]
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1


def chains(stretches: list[tuple[int, int, list[tuple[int, int]]]]) -> Iterator[tuple[int, int, int, int]]:
    """(words covered, template, start, end) of the best chain that ends with each stretch, template by template.

    A stretch continues a chain of its template that ends at most GAP words before it.
    """
    recent: dict[int, deque] = defaultdict(deque)
    for end, length, places in stretches:
        for template, place in sorted(places):
            own = recent[template]
            while own and own[0][0] < end - length - GAP:
                own.popleft()
            best = (length, end - length)
            for before, at, covered, start in own:
                more = min(length, end - before, place - at)
                if more > 0 and covered + more > best[0]:
                    best = (covered + more, start)
            own.append((end, place, *best))
            yield best[0], template, best[1], end


def _spans(stretches: list, scan: Templates) -> tuple[list[dict], float]:
    """Spans of one document that don't overlap, in order, and the largest share of a template covered."""
    found = [(covered, covered / scan.lengths[t], t, start, end) for covered, t, start, end in chains(stretches)]
    taken: list[tuple[int, int, dict]] = []
    for covered, share, t, start, end in sorted((f for f in found if f[1] >= COVERED), key=lambda f: (-f[0], -f[1], f[2:])):
        at = bisect_left(taken, (start,))
        if (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or taken[at][0] >= end):
            taken.insert(at, (start, end, {"label": scan.labels[t], "start": start, "end": end, "covered": share}))
    return [span for _, _, span in taken], max((f[1] for f in found), default=0.0)


def _scan(batches: Iterator[pa.RecordBatch], scan: Templates) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
        named, spans = ([[] for _ in range(len(batch))] for _ in range(2))
        for lo, hi, found in read_words(batch["text"], lower=True, separators=PUNCTUATION):
            counts[lo:hi] = np.diff(found.first)
            words = scan.number(found.hash)
            text = found.text_of_word()
            for phrase, label in scan.phrases:
                at = np.arange(max(len(words) - len(phrase) + 1, 0))
                same = text[at] == text[at + len(phrase) - 1]
                for i, word in enumerate(phrase):
                    same &= words[at + i] == word
                for a in np.flatnonzero(same).tolist():
                    start = int(a - found.first[text[a]])
                    named[lo + text[a]].append({"label": label, "start": start, "end": start + len(phrase), "covered": 1.0})
            # Runs of words that are neighbours in some template.
            joined = np.append(scan.pairs[words[:-1], words[1:]] & (text[:-1] == text[1:]), False)
            edges = np.flatnonzero(np.diff(joined.astype(np.int8), prepend=0)).reshape(-1, 2)
            own: dict[int, list] = defaultdict(list)
            for a, b in edges[edges[:, 1] - edges[:, 0] >= STRETCH - 1].tolist():
                first = int(a - found.first[text[a]])
                own[int(text[a])] += [(first + end, length, places) for end, length, places in scan.automaton.stretches(words[a:b + 1].tolist())]
            for t, stretches in own.items():
                spans[lo + t], score[lo + t] = _spans(stretches, scan)
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(counts), pa.array(named, pa.list_(_SPAN)), pa.array(spans, pa.list_(_SPAN)), pa.array(score)],
                                         ["doc_id", "n_words", "named", "spans", "score"])
