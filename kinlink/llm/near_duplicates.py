"""Link documents whose sets of word n-grams are similar, and group what is linked.

A Jaccard join by prefix filtering. All n-grams are put in one order, rare ones first. Two similar
sets must then share n-grams among the first few of both, so only these prefixes are compared. A
prefix reaches a little further than it must, so that similar sets share not one of its n-grams
but a sixteenth of their size; a document that shares fewer with all others is out of the search:

1. Count n-grams over all documents in a table of fixed size (an order needs no exact counts).
2. Reduce each document to its set's size, a digest of the set, and its prefix. Documents with
   equal sets are one class from here on.
3. Keep the prefix n-grams that more than one document has, of documents with enough of them,
   and gather each class under the smallest class that shares such an n-gram with it.
4. There, test pairs by length, by the position of the shared n-gram and by how the rest of the
   sets is spread; intersect the sets of those that pass. Linked classes are followed breadth
   first, so a large group of near copies gives one link per class, not all its pairs.
5. Take connected components of the links.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.operators.components import components
from kinlink.llm.hashing import mix, text_words, windows
from kinlink.llm.shared_keys import by_batch, is_shared, range_bits, shared_keys
from kinlink.sources.staging import stage

WORDS = 5
PERCENT = 80
COUNT_CELLS = 1 << 20
FILTER_BITS = 1 << 23
# Sets gathered in one task hold about this many n-grams; larger gatherings are split in tiles.
GRAMS_PER_TILE = 2_000_000
SPREAD = 16
# Prefixes of similar sets share one n-gram more for each SHARED_PART n-grams of the set.
SHARED_PART = 16


def gram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted n-gram hashes of each text; a text of fewer words is one n-gram, or none."""
    for _, words, starts in text_words(texts, fold_case=True):
        grams = windows(words, width)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if b - a >= width:
                own = np.sort(grams[a : b - width + 1])
                yield own[np.diff(own, prepend=~own[:1]) != 0]
            else:
                yield windows(words[a:b], b - a) if b > a else words[a:b]


def _shared_at_least(n):
    """How many n-grams the prefixes of two similar sets share, the smaller having ``n``."""
    return 1 + n // SHARED_PART


def _cells(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(COUNT_CELLS - 1)).astype(np.int64)


def gram_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold the n-grams of each of COUNT_CELLS cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, dtype=np.float32)
        for batch in batches:
            for grams in gram_sets(batch.column(0), width):
                np.add.at(counts, _cells(grams), 1)
        yield pa.record_batch([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    if docs.isEmpty():
        return np.zeros(COUNT_CELLS, dtype=np.float32)
    parts = docs.select("text").mapInArrow(count, "counts binary").rdd
    # Summed in several levels, so that few tables of this fixed size reach the driver.
    return parts.map(lambda row: np.frombuffer(row[0], dtype=np.float32)).treeReduce(np.add, depth=5)


def prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's set size and digest, and the rare n-grams two similar sets must share."""
    counts = docs.sparkSession.sparkContext.broadcast(gram_counts(docs, width))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, firsts = [], [], []
            for grams in gram_sets(batch.column(1), width):
                n = len(grams)
                # Equal counts keep the order of the sorted hashes, the same in every document.
                order = np.argsort(counts.value[_cells(grams)], kind="stable")
                sizes.append(n)
                digests.append(int(mix(grams).sum(dtype=np.uint64).view(np.int64)))
                first = n - -(-n * percent // 100) + _shared_at_least(n)
                firsts.append(grams[order[:first]].tobytes())
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.int64())]
            columns = [batch.column(0), *columns, pa.array(firsts, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n_grams", "digest", "prefix"])

    schema = "doc_id long, n_grams long, digest long, prefix binary"
    return docs.mapInArrow(reduce, schema)


def _prefix_keys(table: pa.Table) -> tuple[np.ndarray, None]:
    return np.frombuffer(b"".join(table["prefix"].to_pylist()), dtype=np.uint64), None


def shared_grams(sets: DataFrame, percent: int) -> DataFrame:
    """(gram, digest, place, n_grams) of prefix n-grams that several documents have.

    Documents with too few of them to be similar to any other are left out.
    """
    size = sets.agg(F.count("*"), F.sum(F.length("prefix") / 8)).first()
    bits = range_bits(int(size[1] or 0))
    dealt = by_batch(sets, size[0], "doc_id")

    def keep(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _ = _prefix_keys(table)
        lengths = np.array([len(p.as_buffer()) // 8 for p in table["prefix"]], dtype=np.int64)
        place = np.arange(len(keys)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        shared = is_shared(keys, None, answers, bits)
        # A partner can be smaller than the document, and then shares less.
        least = _shared_at_least(-(-table["n_grams"].to_numpy() * percent // 100))
        enough = np.bincount(owner[shared], minlength=len(lengths)) >= least
        some = np.flatnonzero(shared & enough[owner])
        row = pa.array(owner[some])
        columns = {"gram": pa.array(keys[some].view(np.int64)), "place": pa.array(place[some])}
        return pa.table(columns | {c: table[c].take(row) for c in ("digest", "n_grams")})

    answers = shared_keys(dealt, _prefix_keys, bits, exact=False)
    schema = "gram long, place long, digest long, n_grams long"
    return dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(keep, schema)


def _supported(grams: DataFrame, percent: int) -> DataFrame:
    """``grams`` of several classes, of the classes that have enough of them, with their leader."""
    groups = grams.groupBy("gram").agg(F.min("digest").alias("leader"), F.max("digest").alias("last"))
    places = grams.join(groups.where("leader != last").drop("last"), "gram")
    least = 1 + F.floor(F.ceil(F.first("n_grams") * percent / 100) / SHARED_PART)
    enough = places.groupBy("digest").agg((F.count("*") >= least).alias("enough"))
    return places.join(enough.where("enough").drop("enough"), "digest")


def _links(sets: list[np.ndarray], marks: list[dict[int, int]], percent: int) -> Iterator[tuple]:
    """Links that connect what is similar among the given sets: a forest, not all pairs."""
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    spread = np.stack([np.bincount(s >> np.uint64(60), minlength=SPREAD) for s in sets])
    posts: dict[int, list[tuple[int, int]]] = {}
    for k, own in enumerate(marks):
        for gram, place in own.items():
            posts.setdefault(gram, []).append((k, place))
    posts = {g: np.array(p).T for g, p in posts.items() if len(p) > 1}
    member = np.zeros(int(flat.max(initial=0)) + 1, dtype=bool)
    waiting = np.ones(len(sets), dtype=bool)
    for root in range(len(sets)):
        queue = [root] if waiting[root] else []
        waiting[root] = False
        while queue:
            i = queue.pop()
            near = np.zeros(len(sets), dtype=bool)
            for gram, place in marks[i].items():
                if gram in posts:
                    other, at = posts[gram]
                    rest = np.minimum(sizes[i] - place, sizes[other] - at)
                    most = np.minimum(place, at) + rest
                    near[other[_enough(most, sizes[i] + sizes[other], percent)]] = True
            rest = np.flatnonzero(near & waiting)
            most = np.minimum(spread[i], spread[rest]).sum(axis=1)
            rest = rest[_enough(most, sizes[i] + sizes[rest], percent)]
            if not len(rest):
                continue
            member[flat[ends[i] - sizes[i] : ends[i]]] = True
            both = [int(member[flat[ends[j] - sizes[j] : ends[j]]].sum()) for j in rest.tolist()]
            member[flat[ends[i] - sizes[i] : ends[i]]] = False
            for j in rest[_enough(np.array(both), sizes[i] + sizes[rest], percent)].tolist():
                waiting[j] = False
                queue.append(j)
                yield i, j


def _enough(both: np.ndarray, together: np.ndarray, percent: int) -> np.ndarray:
    """Whether an intersection reaches the threshold, given the sum of the two sizes."""
    return 100 * both >= percent * (together - both)


def _verify(percent: int):
    """Work through gatherings that arrive one after another, sorted by leader and tile."""

    def found(rows: list[tuple]) -> list[tuple[int, int]]:
        digests = [r[0] for r in rows]
        sets = [np.frombuffer(r[1], dtype=np.uint64) for r in rows]
        marks = [{m["gram"]: m["place"] for m in r[2]} for r in rows]
        return [(digests[i], digests[j]) for i, j in _links(sets, marks, percent)]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            out = []
            for leader, tile, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (leader, tile) != key:
                    out += found(rows) if len(rows) > 1 else []
                    key, rows = (leader, tile), []
                rows.append(row)
            yield _pairs(out)
        yield _pairs(found(rows) if len(rows) > 1 else [])

    return verify


def _pairs(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)]
    return pa.record_batch(columns, ["a", "b"])


def _chosen_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The n-gram sets of the documents in ``ids`` (doc_id, digest).

    A bit table of fixed size spares most other documents the shuffle; the join decides.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(slot % 32 AS int))")
    words = ids.select(slot.alias("slot")).groupBy(F.expr("slot div 32").alias("word"))
    words = words.agg(F.bit_or(bit).alias("bits"))
    table = np.zeros(FILTER_BITS // 32, dtype=np.int64)
    for word, bits in words.toLocalIterator():
        table[word] = bits
    table = docs.sparkSession.sparkContext.broadcast(table)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            some = pa.array((table.value[at // 32] >> (at % 32)) & 1 > 0)
            batch = batch.filter(some)
            sets = [g.tobytes() for g in gram_sets(batch.column(1), width)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "grams"])

    chosen = docs.select("doc_id", "text", slot.alias("slot"))
    return chosen.mapInArrow(choose, "doc_id long, grams binary").join(ids, "doc_id")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles (its set's size) and component_id.

    ``docs`` has ``doc_id`` (no value twice) and ``text``; other columns are ignored. Words
    are separated by ASCII white space, and A-Z count as a-z. Two documents are linked when their
    sets of ``words``-grams have a Jaccard similarity of ``percent`` or more; component_id is the
    smallest doc_id reachable by links, a document's own included. A text of fewer words is one
    n-gram; a null or empty one has no set and no links.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    sets = stage(prefixes(docs, words, percent), "prefixes")
    grams = stage(shared_grams(sets.where("n_grams > 0"), percent).distinct(), "shared_grams")
    grams = stage(_supported(grams, percent).drop("leader"), "shared_grams")
    places = _supported(grams, percent)
    marks = F.collect_set(F.struct("gram", "place")).alias("marks")
    gathered = places.groupBy("leader", "digest").agg(marks, F.first("n_grams").alias("n_grams"))
    gathered = stage(gathered, "gathered")

    classes = sets.where("n_grams > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    wanted = stage(classes.join(gathered.select("digest").distinct(), "digest"), "classes")
    chosen = _chosen_sets(docs, wanted, words).select("digest", "grams")

    tiles = F.ceil(F.sum("n_grams") / GRAMS_PER_TILE).cast("long").alias("tiles")
    own = F.pmod(F.xxhash64("digest"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    tiled = gathered.join(gathered.groupBy("leader").agg(tiles), "leader").select(
        "leader", "digest", "marks", "tiles", own.alias("own"), other.alias("other")
    )
    # Each class meets every chunk of its gathering in one tile, so each pair meets once.
    tile = (F.least("own", "other") * F.col("tiles") + F.greatest("own", "other")).alias("tile")
    pairs = tiled.join(chosen, "digest").select("leader", tile, "digest", "grams", "marks")
    pairs = pairs.repartition("leader", "tile").sortWithinPartitions("leader", "tile")
    links = pairs.mapInArrow(_verify(percent), "a long, b long")

    found = sets.join(components(links), F.col("digest") == F.col("node"), "left")
    group = F.coalesce("component", "digest")
    # A set of its own needs no group: only documents with equal or linked sets are grouped.
    found = found.select("doc_id", F.col("n_grams").alias("n_shingles"), group.alias("group"))
    first = found.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id"))
    found = found.join(first, "group", "left")
    return found.select("doc_id", "n_shingles", component.alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles agree to 85 percent or more."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return similar_documents(docs, words=4, percent=85)
