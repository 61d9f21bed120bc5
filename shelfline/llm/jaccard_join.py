"""Group near-duplicate documents: a similarity join of their word shingles by chosen paths.

In each run a set of shingles picks few of its own elements by a hash that all
sets share, and under each picked element picks again. Sets with the same path
of elements meet in a bucket. Two sets of Jaccard similarity 0.8 follow at
least one common path with a probability that depends on the depth alone, so a
fixed number of runs reaches the target recall at any size of the corpus.
Documents that merely share a passage part ways on the second element.

Buckets are compared exactly. Equal sets count as one node with a weight, a
pair is compared only in the first bucket that it shares, and a large bucket is
cut into tiles that separate tasks compare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import shared_folder
from .words import PLAIN, hash_words, mix, slices

#: Words of a shingle; a text of fewer words is one shingle.
SHINGLE = 5
#: Least Jaccard similarity of a link.
SIMILARITY = 0.8
#: Elements on a path.
DEPTH = 2
#: Share of the pairs at exactly the least similarity that must be found; more similar ones are found more surely.
RECALL = 0.999
#: Sets and shingles that a task holds of either side of a tile.
TILE_SETS, TILE_SHINGLES = 2_500, 4_000_000

CLASS, LINKS = "duplicate_class", "n_links"


def runs_for(recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs that reach the recall: sets at the least similarity share one pick per step on average, or more."""
    found = 1.0
    for _ in range(depth):
        found = 1 - math.exp(-found)
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text by text, and the offsets of each text."""
    words = hash_words(column, PLAIN)
    start, hashes = words.windows(SHINGLE)
    row = words.row[start]
    counts = words.counts()
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(few):
        # Sum up the words of short texts, each weighted by its place.
        first = (np.cumsum(counts) - counts)[few]
        short = np.zeros(len(few), np.uint64)
        for k in range(SHINGLE - 1):
            has = counts[few] > k
            short[has] += mix(words.hash[first[has] + k] + np.uint64(k + 1))
        row, hashes = np.concatenate((row, few)), np.concatenate((hashes, short))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    row, hashes = row[fresh], hashes[fresh]
    return hashes, np.searchsorted(row, np.arange(len(column) + 1))


def node_ids(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(99)))))
    return mix(total[at[1:]] - total[at[:-1]] + (at[1:] - at[:-1]).astype(np.uint64)).view(np.int64)


def paths(hashes: np.ndarray, at: np.ndarray, runs: int, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Every path that each set follows: (set, path)."""
    sizes = at[1:] - at[:-1]
    limit = np.minimum(1 / (SIMILARITY * np.maximum(sizes, 1)), 1.0) * float(2**63)
    limit = np.minimum(limit, float(2**63 - 1024)).astype(np.uint64)
    limit[sizes == 1] = np.uint64(2**63)
    all_sets, all_paths = [], []
    for run in range(runs):
        owner = np.flatnonzero(sizes)
        path = np.full(len(owner), mix(np.array([run + 1], np.uint64))[0])
        for _ in range(depth):
            n = sizes[owner]
            node = np.repeat(np.arange(len(owner)), n)
            element = hashes[np.repeat(at[owner] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(int(n.sum()))]
            draw = ((element ^ path[node]) * np.uint64(0x9FB21C651E98DF25)) ^ (path[node] >> np.uint64(7))
            draw = (draw ^ (draw >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            picked = np.flatnonzero((draw >> np.uint64(1)) <= limit[owner[node]])
            path, owner = mix(path[node[picked]] * np.uint64(3) + element[picked]), owner[node[picked]]
        all_sets.append(owner)
        all_paths.append(path)
    return np.concatenate(all_sets), np.concatenate(all_paths)


def _signatures(runs: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                hashes, at = shingle_sets(part.column("text"))
                owner, path = paths(hashes, at, runs)
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], np.arange(len(part) + 1))
                sizes = at[1:] - at[:-1]
                node = pa.array(node_ids(hashes, at), pa.int64(), mask=sizes == 0)
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(path[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("content"), node, pa.array(sizes, pa.int64()), lists], names=["doc", "content", "node", "size", "paths"])

    return sign


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the documents that stand for a node."""
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, at = shingle_sets(part.column("text"))
            own = node_ids(hashes, at) == part.column("node").to_numpy()
            # Half of each hash is enough within a bucket.
            sets = [hashes[a:b].astype(np.uint32).tobytes() if ok else None for a, b, ok in zip(at[:-1], at[1:], own)]
            table = pa.RecordBatch.from_arrays([part.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])
            yield table.filter(pa.array(own))


def _compare(table: pa.Table) -> pa.Table:
    """Links of the pairs whose first common bucket this is, and the groups that they form in this tile."""
    bucket = table.column("bucket")[0].as_py()
    nodes, weights = table.column("node").to_numpy(), table.column("weight").to_numpy()
    upper = table.column("upper").to_numpy(zero_copy_only=False)
    lower = table.column("lower").to_numpy(zero_copy_only=False)
    left, right = np.flatnonzero(upper), np.flatnonzero(lower)
    if not len(left) or not len(right):
        return pa.table({"node": nodes[:0], "links": nodes[:0], "near": nodes[:0]})
    same = upper.all() and lower.all()
    pending = np.ones((len(left), len(right)), bool)
    if same:
        pending = np.triu(pending, 1)
    earlier: dict[int, list[int]] = {}
    for k, own in enumerate(table.column("buckets").to_pylist()):
        for other in own:
            if other < bucket:
                earlier.setdefault(other, []).append(k)
    place_left, place_right = np.full(len(nodes), -1), np.full(len(nodes), -1)
    place_left[left], place_right[right] = np.arange(len(left)), np.arange(len(right))
    for members in earlier.values():
        if len(members) > 1:
            a, b = place_left[members], place_right[members]
            pending[np.ix_(a[a >= 0], b[b >= 0])] = False
    sets = [np.frombuffer(x, np.uint32) for x in table.column("shingles").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    elements, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    right_numbers = np.concatenate([numbers[ends[k] - sizes[k] : ends[k]] for k in right])
    right_at = np.concatenate(([0], np.cumsum(sizes[right])[:-1]))
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    marked = np.zeros(len(elements), np.int32)
    for i in np.flatnonzero(pending.any(axis=1)):
        a = left[i]
        own = numbers[ends[a] - sizes[a] : ends[a]]
        marked[own] = 1
        wanted = np.flatnonzero(pending[i])
        if 4 * len(wanted) > len(right):
            common = np.add.reduceat(marked[right_numbers], right_at)[wanted]
        else:
            common = np.array([marked[numbers[ends[b] - sizes[b] : ends[b]]].sum() for b in right[wanted]])
        marked[own] = 0
        near = right[wanted[common >= SIMILARITY * (sizes[a] + sizes[right[wanted]] - common) - 1e-9]]
        links[a] += weights[near].sum()
        links[near] += weights[a]
        groups = np.unique(np.append(root[near], root[a]))
        if len(groups) > 1:
            root[np.isin(root, groups)] = groups[0]
    linked = np.flatnonzero(links)
    return pa.table({"node": nodes[linked], "links": links[linked], "near": nodes[root[linked]]})


def components(edges: DataFrame) -> DataFrame:
    """Smallest node of each connected group: (node, root), for edges (node, near).

    Every step ties each node's neighbours to the smallest one among them, which
    flattens a chain of n nodes in about log n steps.
    """
    shared_folder(edges.sparkSession)
    ordered = F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")
    edges = edges.where("node != near").select(*ordered).distinct().checkpoint()
    state = None
    while True:
        # Larger neighbours move to the smallest neighbour, then smaller ones do.
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        large = both.where("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        large = large.distinct().checkpoint()
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = large.join(least, "node").select(F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near")).alias("node"), F.col("least").alias("near"))
        edges = small.where("node != near").distinct().checkpoint()
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near") % (1 << 31))).head())
        if now == state:
            return edges.select("node", F.col("near").alias("root"))
        state = now


def near_duplicate_classes(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, its class and its number of links.

    Linked documents have a Jaccard similarity of at least 0.8 between their
    sets of five-word shingles. A class holds all documents that links connect
    and is named by its smallest id. ``n_links`` counts the other documents that
    one is linked with, equal texts included. A null text, or one without a
    word, has no links and a class of its own. Repeated rows count as copies, and
    rows without an id or with a shared one have links like all others; a class
    of rows without ids has no name (NULL).
    """
    spark = documents.sparkSession
    shared_folder(spark)
    # Ids may be missing or shared, so a text is found again by its id and a hash of itself.
    texts = documents.select(F.col(doc_id).cast("long").alias("doc"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    signed = texts.mapInArrow(_signatures(runs_for()), "doc long, content long, node long, size long, paths array<long>").checkpoint()
    named_first = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "content")
    nodes = signed.where("node is not null").groupBy("node").agg(F.min(named_first).alias("best"), F.count("*").alias("weight"), F.first("size").alias("size"), F.first("paths").alias("paths"))
    nodes = nodes.withColumns({"doc": F.col("best.doc"), "content": F.col("best.content")})

    member = nodes.select("node", "size", F.explode(F.array_distinct("paths")).alias("bucket"))
    # Buckets of the same sets are compared once; the sum of hashes tells them apart.
    buckets = member.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("size").alias("shingles"), F.sum(F.xxhash64("node") % (1 << 40)).alias("who"))
    buckets = buckets.where("n > 1").groupBy("n", "shingles", "who").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.greatest(F.col("n") / TILE_SETS, F.col("shingles") / TILE_SHINGLES)).cast("int")
    met = member.join(buckets.select("bucket", blocks.alias("blocks")), "bucket").select("node", "bucket", "blocks")
    met = met.groupBy("node").agg(F.collect_list(F.struct("bucket", "blocks")).alias("met")).checkpoint()

    wanted = met.join(nodes.select("node", "doc", "content", "weight"), "node")
    source = wanted.select("node", F.col("doc").alias("source_doc"), F.col("content").alias("source_content"))
    same_text = F.col("doc").eqNullSafe(F.col("source_doc")) & (F.col("content") == F.col("source_content"))
    sets = texts.join(source, same_text).select("node", "text").mapInArrow(_sets, "node long, shingles binary")
    sets = sets.groupBy("node").agg(F.first("shingles").alias("shingles"))
    rows = wanted.join(sets, "node").select("node", "weight", "shingles", F.col("met.bucket").alias("buckets"), F.explode("met").alias("m"))
    block = F.pmod(F.xxhash64("node"), F.col("m.blocks")).cast("int")
    rows = rows.select("node", "weight", "shingles", "buckets", "m.bucket", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("m.blocks") - 1)).alias("other"))
    first, second = F.least("block", "other"), F.greatest("block", "other")
    rows = rows.select("node", "weight", "shingles", "buckets", "bucket", first.alias("i"), second.alias("j"), (F.col("block") == first).alias("upper"), (F.col("block") == second).alias("lower"))
    found = rows.groupBy("bucket", "i", "j").applyInArrow(_compare, "node long, links long, near long").checkpoint()

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select("node", "near"))
    named = nodes.select("node", "doc", "weight").join(roots, "node", "left").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("doc").alias("class"))
    named = named.join(names, "root").select("node", "class", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"))
    return signed.select("doc", "node").join(named, "node", "left").select(F.col("doc").alias(doc_id), F.coalesce("class", "doc").alias(CLASS), F.coalesce("links", F.lit(0)).alias(LINKS))
