"""Exact n-gram Jaccard join: documents whose shingle sets overlap enough, and their groups.

A document's set is its distinct k-word shingles.  Two documents link when their sets'
intersection holds at least a given percentage of their union.  The join keeps the sets in
one global order (rare shingles first) and works in four steps:

1. Equal sets are one node from here on, so copies cost nothing further.
2. Hashes deal each set's shingles over more parts than two linked sets may have differences, so
   linked sets have equal parts.  Sets that share a whole part, directly or through others, form a
   family.  Links never cross families.  A single shingle in common, which unrelated texts have ever
   more often as the corpus grows, rarely makes a family: the rest of its part differs.
3. Each family's sets are stored as a prefix tree.  A walk of the tree counts the overlap with
   all other sets once per shared path and leaves a subtree as soon as no other set could still
   reach the threshold with the shingles that remain.  Small families share a task; a family
   too large for one task is dealt over many, first by itself, then by one set per group
   found so far, and last, only where several groups are left, every part against every part.
4. Links become groups by star contraction.

The global order puts shingles of one document first, then those of few, then those of many.
Document frequencies are counted over the whole corpus and sent to the tasks in tables of
bounded size: one bit per shingle hash for "in several documents", and the most frequent
shingles by name.  Any such tables give the same links; good ones keep shared passages out of
the parts that are compared, and so families small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.frequencies import Frequencies, count_frequencies, gathered
from contrail.llm.sources import read_table
from contrail.llm.words import mix, read_words
from contrail.operators.graph import component_roots
from contrail.operators.lookups import bounded_broadcast
from contrail.session import shared_dir

#: Shingles that one task's prefix tree holds at once, about.
TREE_SHINGLES = 1_500_000
#: Parts over which a set's shingles are dealt, for each difference that a linked set may have and one more.
PARTS_PER_DIFFERENCE = 2
_ID_BITS = np.uint64((1 << 56) - 1)


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    `docs` has a unique `doc_id` (long) and `text`; other columns are ignored.  Words are runs of
    non-blank characters with A-Z read as a-z.  A text of 1 to `words` - 1 words has one shingle, the
    whole text; a null, empty or blank text has none and links with nothing.  component_id is the
    smallest doc_id among the documents that links lead to, the document itself included.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select("doc_id", "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = spark.sparkContext.broadcast(count_frequencies(docs, lambda batch: (x for _, x in _sets(batch, words)), parts))
    sets = docs.mapInArrow(lambda batches: _fingerprints(batches, words),
                           "doc_id long, n_shingles long, node long").checkpoint(eager=True)
    edges = (docs.mapInArrow(lambda batches: _part_stars(batches, words, percent, order.value, parts),
                             "range int, keys binary, nodes binary")
             .groupBy("range").applyInArrow(_join_stars, "src long, dst long").distinct())
    families = component_roots(edges).withColumnsRenamed({"id": "node", "root": "family"})
    members = (sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
               .join(families, "node").checkpoint(eager=True))
    links = _family_links(docs, members, lambda batches: _ordered_sets(batches, words, order.value), percent)
    groups = component_roots(links).withColumnsRenamed({"id": "node", "root": "found"})
    placed = sets.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("found", "node")).alias("place"))
    placed = placed.checkpoint(eager=True)
    several = (placed.where("place IS NOT NULL").groupBy("place")
               .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size")).where("size > 1").drop("size")
               .checkpoint(eager=True))  # a plain table, so that the join may split a large group
    return placed.join(several, "place", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group that links lead through, the smallest doc_id stays."""
    kept = jaccard_groups(docs, words, percent).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_groups(read_table(spark, source_dir, "documents"), words=4, percent=85)


# --- sets and their order -------------------------------------------------------------------

def _sets(batch: pa.RecordBatch, words: int, order: Frequencies | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingles) of every text that has words.

    A shingle is a 56-bit number.  With `order`, its frequency class stands above it, so that
    the numbers sort in the global order.
    """
    for lo, _, found in read_words(batch["text"], lower=True):
        hashes, at = found.windows(words, short=True)
        hashes &= _ID_BITS
        if order is not None:
            hashes |= order.classes(hashes) << np.uint64(56)
        bounds = np.searchsorted(at, found.first)
        for i in np.flatnonzero(np.diff(bounds)):
            one = np.sort(hashes[bounds[i]:bounds[i + 1]])
            yield lo + int(i), one[np.concatenate([[True], one[1:] != one[:-1]])]


def _node(shingles: np.ndarray) -> int:
    """One number for a set, from sums over its shingles."""
    ids = shingles & _ID_BITS
    a, b = mix(ids, 1).sum(dtype=np.uint64), mix(ids, 2).sum(dtype=np.uint64)
    return int(mix(np.array([a, b, len(ids)], np.uint64) * np.array([1, 3, 5], np.uint64), 3).sum(dtype=np.uint64, keepdims=True).view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, node = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for row, shingles in _sets(batch, words):
            size[row], node[row] = len(shingles), _node(shingles)
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(size), pa.array(node)],
                                         ["doc_id", "n_shingles", "node"])


# --- families -------------------------------------------------------------------------------

def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every key, its smallest node (sorted by key), and links from its other nodes to that one."""
    by = np.lexsort((nodes, keys))
    keys, nodes = keys[by], nodes[by]
    first = np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0
    least = nodes[np.flatnonzero(first)][np.cumsum(first) - 1]
    links = np.unique(np.stack([nodes[nodes != least], least[nodes != least]]), axis=1)
    return keys[first], nodes[first], links


def _schemes(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """(scheme, most shingles that two linked sets don't share) of the two schemes that a set of this size takes part in.

    Sizes are cut so that linked sets are in the same range or in neighbouring ones; a scheme covers two neighbouring ranges.
    """
    scheme, end = 0, 2
    while end <= size:
        scheme, end = scheme + 1, 100 * end // percent + 1
    for _ in range(2):
        yield scheme, 2 * (end - 1) * (100 - percent) // (100 + percent)
        scheme, end = scheme + 1, 100 * end // percent + 1


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """56-bit keys of a set, ordered as in the global order; two linked sets that differ have one in common at least.

    Hashes deal the shingles over more parts than linked sets may have differences, so some parts are equal in both.
    Parts are ranked by how rare their content is, and only as many are kept as it takes for an equal one to be among them.
    A part with a shingle of one document alone is none of the equal ones and needs no key.
    """
    single = int(np.searchsorted(shingles, np.uint64(1 << 56)))
    if single > len(shingles) - -(-percent * len(shingles) // 100):  # more than any linked set could lack
        return np.zeros(0, np.uint64)
    keys = [np.zeros(0, np.uint64)]
    ids = shingles & _ID_BITS
    for scheme, differences in _schemes(len(shingles), percent):
        if not differences:
            continue
        parts = PARTS_PER_DIFFERENCE * (differences + 1)
        part = ((ids & np.uint64(0xFFFFFFFF)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        own = np.zeros(parts, bool)
        own[part[:single]] = True
        wanted = differences + 1 - int(own.sum())
        if wanted <= 0:
            continue
        rarity = np.bincount(part, np.maximum(1, 32 - (shingles >> np.uint64(56)).astype(np.int64)), parts)
        by = np.argsort(part, kind="stable")
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(ids[by], 4), dtype=np.uint64)])
        at = np.searchsorted(part[by], np.arange(parts + 1))
        content = mix(total[at[1:]] - total[at[:-1]] + np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), 5 + scheme)
        others = np.flatnonzero(~own)
        best = others[np.lexsort((content[others], -rarity[others]))[:wanted]]
        keys.append(content[best] >> np.uint64(8))
    return np.concatenate(keys)


def _part_stars(batches: Iterator[pa.RecordBatch], words: int, percent: int, order: Frequencies, ranges: int) -> Iterator[pa.RecordBatch]:
    """Link the nodes of each key within the task, and pass on one node per key.

    So a key that very many sets share sends one value per task.  Rows hold either keys of one
    of `ranges` ranges with their nodes, or (without keys) pairs of linked nodes.
    """
    def keyed() -> Iterator[np.ndarray]:
        seen = set()
        for batch in batches:
            for _, shingles in _sets(batch, words, order):
                keys = part_keys(shingles, percent)
                if len(keys) and (node := _node(shingles)) not in seen:
                    seen.add(node)
                    yield np.stack([keys, np.full(len(keys), node).astype(np.uint64)], axis=1)

    for pairs in gathered(keyed()):
        keys, nodes, links = _stars(pairs[:, 0], pairs[:, 1].view(np.int64))
        cuts = np.searchsorted(keys, np.array([(i << 56) // ranges for i in range(ranges)] + [1 << 56], np.uint64))
        yield pa.RecordBatch.from_arrays([
            pa.array([*range(ranges), int(nodes[0]) % ranges], pa.int32()),
            pa.array([*(keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])), None], pa.binary()),
            pa.array([*(nodes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])), links.tobytes()], pa.binary())],
            ["range", "keys", "nodes"])


def _join_stars(rows: pa.Table) -> pa.Table:
    """Links between the nodes that different tasks passed on for the same key, and those found before."""
    keys, nodes, found = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
    for x, y in zip(rows["keys"].to_pylist(), rows["nodes"].to_pylist()):
        if x is None:
            found.append(np.frombuffer(y, np.int64).reshape(2, -1))
        else:
            keys.append(np.frombuffer(x, np.uint64))
            nodes.append(np.frombuffer(y, np.int64))
    links = np.concatenate([_stars(np.concatenate(keys), np.concatenate(nodes))[2], *found], axis=1)
    return pa.table({"src": links[0], "dst": links[1]})


# --- links within families ------------------------------------------------------------------

def _ordered_sets(batches: Iterator[pa.RecordBatch], words: int, order: Frequencies) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(_sets(batch, words, order))
        rows = pa.array([i for i, _ in found], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(batch[c].take(rows) for c in ("family", "node", "total")), pa.array([x.tobytes() for _, x in found], pa.binary())],
            ["family", "node", "total", "shingles"])


def _family_links(docs: DataFrame, members: DataFrame, ordered, percent: int) -> DataFrame:
    """(src, dst): links that join the linked sets within every family into their groups.

    The texts are read once more, for the sets of all families; every comparison then takes these.
    """
    totals = members.groupBy("family").agg(F.sum("n").alias("total"))
    sized = members.join(totals, "family").select("family", "node", "doc_id", "n", "total").checkpoint(eager=True)
    chosen = bounded_broadcast(sized.select(F.col("doc_id").alias("_id"), "family", "node", "total"))
    sets = (docs.join(chosen, F.col("doc_id") == F.col("_id")).select("text", "family", "node", "total")
            .mapInArrow(ordered, "family long, node long, total long, shingles binary").checkpoint(eager=True))
    small = F.col("total") <= TREE_SHINGLES
    tasks = 1 + (sized.where(small).agg(F.sum("n")).first()[0] or 0) // TREE_SHINGLES
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("total") / TREE_SHINGLES))  # of a large family

    def link(rows: DataFrame) -> DataFrame:
        """Links among the sets of each task in `tasks`; sets of equal `label` are known to be connected."""
        return (rows.select("family", "node", "label", "shingles", F.explode("tasks").alias("task")).groupBy("task")
                .applyInArrow(lambda rows: _tree_links(rows, percent), "src long, dst long").checkpoint(eager=True))

    own = F.when(small, F.pmod(F.xxhash64("family"), F.lit(tasks))).otherwise(F.xxhash64("family", part))
    links = link(sets.withColumns({"label": F.col("node"), "tasks": F.array(own)}))
    large = sized.where(~small)
    if large.isEmpty():
        return links

    def link_again(labelled: DataFrame, tasks: F.Column) -> DataFrame:
        chosen = bounded_broadcast(labelled.select(F.col("node").alias("_node"), "label", tasks.alias("tasks")))
        return link(sets.where(~small).join(chosen, F.col("node") == F.col("_node")))

    def labelled() -> DataFrame:
        """Large families in which several groups are left."""
        roots = component_roots(links).withColumnsRenamed({"id": "node", "root": "label"})
        now = large.join(roots, "node", "left").withColumn("label", F.coalesce("label", "node"))
        open_ones = now.groupBy("family").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b").select("family")
        return now.join(open_ones, "family").checkpoint(eager=True)

    # One set of each group, so that groups that were dealt over several tasks meet.
    first = labelled().groupBy("family", "label").agg(F.min(F.struct("node", "n")).alias("x")).select("family", "label", "x.*")
    again = first.join(first.groupBy("family").agg(F.sum("n").alias("total")), "family")
    links = links.unionByName(link_again(again, F.array(F.xxhash64("family", part))))
    # Whatever is left apart by then is compared in full: every part of the family with every part.
    other = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("total") / TREE_SHINGLES) - 1)
    pairs = F.transform(other, lambda x: F.xxhash64("family", F.least(x, part), F.greatest(x, part)))
    return links.unionByName(link_again(labelled(), pairs))


def _tree_links(rows: pa.Table, percent: int) -> pa.Table:
    """Links that join the linked sets of one task into their groups; each family has a tree of its own."""
    nodes, labels, families = (rows[c].to_numpy() for c in ("node", "label", "family"))
    sets, links = rows["shingles"].to_pylist(), [np.zeros((0, 2), np.int64)]
    by = np.argsort(families, kind="stable")
    for own in np.split(by, np.flatnonzero(np.diff(families[by])) + 1):
        found = tree_join([np.frombuffer(sets[i], np.uint64) for i in own], percent, np.unique(labels[own], return_inverse=True)[1])
        links.append(own[np.array(found, np.int64).reshape(-1, 2)])
    a, b = np.concatenate(links).T
    return pa.table({"src": nodes[a], "dst": nodes[b]})


def tree_join(sets: list[np.ndarray], percent: int, group: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (i, j) of linked sets, enough to connect all that links connect; `group` has known connections.

    Sets are sorted arrays without repeats.  They are walked in lexicographic order, which is a depth-first walk
    of their prefix tree; `path` holds, per branching node above the current set, the overlap
    of the path to it with every set.  A node is left when no set could reach the threshold, for
    any set below it, with what remains of both; a set is passed over when all of fitting size
    are in its group already.
    """
    group = group.copy()
    size = np.array([len(x) for x in sets])
    ids, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = np.bincount(ranks)[ranks] > 1   # the others can't add to an overlap
    ranks, owner = ranks[shared], owner[shared]
    by = np.argsort(ranks, kind="stable")
    holders, at = owner[by], np.searchsorted(ranks[by], np.arange(len(ids) + 1))
    length = np.bincount(owner, minlength=len(sets))
    cut = np.cumsum(length) - length
    tokens = [ranks[a:a + n] for a, n in zip(cut, length)]
    order = sorted(range(len(sets)), key=lambda i: tokens[i].astype(">u4").tobytes())
    common = np.zeros(len(sets) + 1, np.int64)  # with the set before, in this order
    for k in range(1, len(order)):
        x, y = tokens[order[k - 1]], tokens[order[k]]
        m = min(len(x), len(y))
        differ = x[:m] != y[:m]
        common[k] = differ.argmax() if differ.any() else m

    def overlaps(some: np.ndarray) -> np.ndarray:
        """How many of the given shingles each set has."""
        if len(some) == 0:
            return np.zeros(len(sets), np.int64)
        return np.bincount(np.concatenate([holders[at[t]:at[t + 1]] for t in some]), minlength=len(sets))

    def reachable(below: np.ndarray, depth: int, so_far: np.ndarray) -> np.ndarray:
        """Which sets could still link with one of those below a node at this depth."""
        rest = np.minimum(length - so_far, length[below].max() - depth)
        return (100 + percent) * (so_far + rest) >= percent * (size[below].min() + size)

    links: list[tuple[int, int]] = []
    path = [(0, np.zeros(len(sets), np.int64))]
    k = 0
    while k < len(order):
        i, depth = order[k], int(common[k])
        while path[-1][0] > depth:
            path.pop()
        if path[-1][0] < depth:
            path.append((depth, path[-1][1] + overlaps(tokens[i][path[-1][0]:depth])))
            apart = np.flatnonzero(common[k + 1:] < depth)[0] if (common[k + 1:] < depth).any() else len(order) - k - 1
            below = np.array(order[k:k + 1 + apart])
            able = reachable(below, depth, path[-1][1])
            able[below] = True
            if (group[able] == group[i]).all():
                k += len(below)
                continue
        so_far = path[-1][1]
        able = reachable(np.array([i]), depth, so_far) & (group != group[i])
        step = max(8, len(sets[i]) * (100 - percent) // 100 + 1)
        while able.any() and depth < length[i]:
            so_far = so_far + overlaps(tokens[i][depth:depth + step])
            depth, step = min(depth + step, int(length[i])), 4 * step
            able &= reachable(np.array([i]), depth, so_far)
        for j in np.flatnonzero(able):
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
        k += 1
    return links
