"""Near copies: texts whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

Candidates come from chosen paths.  A set is split again and again: at every node
of a tree a few of its elements are sampled by a hash of the node, and the set goes
down one branch for each.  Sets that share sampled elements meet in a bucket, and
so the more surely the more alike they are.  Small buckets are compared pair by
pair, and the whole is repeated in independent runs until a pair at the threshold
is found with the wanted recall.  Candidates are then compared exactly.

Large sets are sampled and compared by sketches of fixed size.  In a small set one
element can fill much of a sketch, so small sets are sampled and compared by their
own elements.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm.columns import sent_if_small, written
from rigflow.llm.components import components
from rigflow.llm.textbytes import Chunk, chunks, mix, ngrams, within_docs, words
from rigflow.sources.tables import read_table

RUN = 5
SIMILARITY = 0.8
RECALL = 0.995
DEPTH = 3
PLACES = 64
#: Sketches at least this alike become candidates; well below the threshold, as a sketch only estimates.
SKETCH_SIMILARITY = 0.5
#: Members of a bucket with sketches at least this alike stand for each other in later batches.
COVERED = 0.9
BLOCK = 2000


def runs_needed(recall: float, depth: int) -> int:
    """Independent runs after which a pair at the threshold has met with probability ``recall``.

    On average one shared element is sampled per node, so the chance of meeting at a
    given depth is that of a branching process with one child to live so long.
    """
    alive = 1.0
    for _ in range(depth):
        alive = 1 - math.exp(-alive)
    return math.ceil(math.log(1 - recall) / math.log(1 - alive))


def _sets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word runs of each document as 40-bit values in order, and where each document's begin (and the end).

    A document with fewer words than a run has one element, all its words.
    """
    found = words(chunk)
    n_words = np.diff(found.docs)
    parts = []
    for length in range(1, RUN + 1):
        starts = within_docs(found.docs, length)
        owner = np.searchsorted(found.docs, starts, side="right") - 1
        if length < RUN:
            owner, starts = owner[n_words[owner] == length], starts[n_words[owner] == length]
        values = ngrams(found.hashes, length)[starts]
        parts.append((owner.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)))
    keys = np.unique(np.concatenate(parts))
    return keys & np.uint64((1 << 40) - 1), np.searchsorted(keys >> np.uint64(40), np.arange(len(n_words) + 1))


def _sketches(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each set, its smallest value in each of ``PLACES`` stretches; an empty stretch borrows from the next full one."""
    n = len(at) - 1
    owner, place = np.repeat(np.arange(n), np.diff(at)), (values >> np.uint64(34)).astype(np.int64)
    first = np.flatnonzero(np.diff(owner * PLACES + place, prepend=-1))
    least, full = np.zeros((n, PLACES), np.uint64), np.zeros((n, PLACES), bool)
    least[owner[first], place[first]] = values[first]
    full[owner[first], place[first]] = True
    wide = np.where(np.tile(full, 2), np.arange(2 * PLACES), 4 * PLACES)
    source = np.minimum.accumulate(wide[:, ::-1], axis=1)[:, ::-1][:, :PLACES]
    distance = (source - np.arange(PLACES)).astype(np.uint64)
    return mix(np.take_along_axis(least, source % PLACES, axis=1) + (distance << np.uint64(41)))


def _padded(values: np.ndarray, at: np.ndarray, small: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of each of the sets ``small`` in a row of ``PLACES``, and which places they fill."""
    place = at[small][:, None] + np.arange(PLACES)
    filled = place < at[small + 1][:, None]
    return np.where(filled, values[np.where(filled, place, 0)], np.uint64(0)), filled


def _leaves(values: np.ndarray, chosen: np.ndarray, first: int, runs: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every path of every run; a value is sampled when its hash is below its ``chosen``."""
    owners, buckets = [], []
    for run in range(runs):
        owner = np.arange(len(values))
        path = np.full(len(values), mix(np.array([first + run], np.uint64))[0])
        for _ in range(depth):
            drawn = mix(values[owner] ^ path[:, None])
            node, place = np.nonzero(drawn < chosen[owner])
            owner, path = owner[node], mix(drawn[node, place])
        owners.append(owner)
        buckets.append(path)
    return np.concatenate(owners), np.concatenate(buckets)


def _sampled(sizes: np.ndarray) -> np.ndarray:
    """Bound on the hashes of sampled values, so that two sets at the threshold share one on average (single elements have only copies)."""
    return (2.0**64 / (SIMILARITY * np.maximum(sizes, 2))).astype(np.uint64)


def _only(values: np.ndarray, at: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of the sets ``chosen``, and where each set's begin (and the end)."""
    sizes = np.diff(at)
    inside = np.zeros(len(sizes), bool)
    inside[chosen] = True
    return values[np.repeat(inside, sizes)], np.append(0, np.cumsum(sizes[chosen]))


def _bytes_of(rows: np.ndarray, at: np.ndarray, n: int) -> pa.Array:
    """``n`` binary values: each of ``rows`` at its place ``at``, NULL elsewhere."""
    out = [None] * n
    for i, row in zip(at, rows, strict=True):
        out[i] = row.tobytes()
    return pa.array(out, pa.binary())


def _describe(batches: Iterator[pa.RecordBatch], runs: int, depth: int) -> Iterator[pa.RecordBatch]:
    places = mix(np.arange(1, PLACES + 1, dtype=np.uint64))
    for batch in batches:
        for chunk in chunks(batch.column("__text"), 4096):
            values, at = _sets(chunk)
            sizes = np.diff(at)
            some = np.flatnonzero(sizes)
            sums = np.zeros(len(sizes), np.uint64)
            if len(some):
                sums[some] = mix(np.add.reduceat(mix(values), at[some]) + sizes[some].astype(np.uint64))
            # Sets between the two bounds are in both, so any two at the threshold have one in common.
            small, large = np.flatnonzero((sizes > 0) & (sizes <= PLACES)), np.flatnonzero(sizes > SIMILARITY * PLACES)
            own, filled = _padded(values, at, small)
            sketches = _sketches(*_only(values, at, large))
            by_own = _leaves(own, np.where(filled, _sampled(sizes[small])[:, None], np.uint64(0)), 1, runs, depth)
            by_sketch = _leaves(sketches + places, np.broadcast_to(_sampled(np.array([PLACES])), sketches.shape), 1 + runs, runs, depth)
            owner = np.concatenate([small[by_own[0]], large[by_sketch[0]]])
            bucket = np.concatenate([by_own[1] | np.uint64(1), by_sketch[1] & ~np.uint64(1)])
            order = np.argsort(owner, kind="stable")
            n_leaves = np.bincount(owner, minlength=len(sizes))
            # Shortened values may coincide, which adds candidates and loses none; 0 marks places not filled.
            short = np.where(filled, np.maximum(own.astype(np.uint16), 1), 0).astype(np.uint16)
            raw = values.astype(np.uint32)
            rows = slice(chunk.first, chunk.last)
            kept = [c for c in batch.schema.names if c != "__text"]
            offsets = lambda n: pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c)[rows] for c in kept),
                    pa.array(sizes, pa.int64()),
                    pa.array(sums.view(np.int64)),
                    _bytes_of(sketches.astype(np.uint16), large, len(sizes)),
                    _bytes_of(short, small, len(sizes)),
                    pa.array([raw[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()),
                    pa.ListArray.from_arrays(offsets(n_leaves), pa.array(bucket[order].view(np.int64))),
                ],
                [*kept, "size", "set", "sketch", "short", "elements", "buckets"],
            )


def _alike(sketches: np.ndarray, one: np.ndarray, small: bool) -> np.ndarray:
    """Which members of a bucket may be near copies of ``one``: by elements in common for small sets, else by equal places."""
    if not small:
        return (sketches == one).mean(axis=1) >= SKETCH_SIMILARITY
    own = np.zeros(1 << 16, bool)
    own[one] = True
    own[0] = False
    common = own[sketches].sum(axis=1)
    return common >= SIMILARITY * ((sketches > 0).sum(axis=1) + (one > 0).sum() - common) - 1e-3


def _link_bucket(keys: np.ndarray, sketches: np.ndarray, small: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that join all alike members of a bucket: every member reached takes those like it from the rest."""
    rest, reached = np.arange(1, len(keys)), [0]
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        one = reached.pop()
        like = _alike(sketches[rest], sketches[one], small)
        if like.any():
            yield keys[rest[like]], np.full(like.sum(), keys[one])
            reached.extend(rest[like])
            rest = rest[~like]


def _cover(sketches: np.ndarray) -> np.ndarray:
    """Members of a bucket such that each member is one of them or nearly equals one.

    Unlikeness adds up at most, so a near copy of any member is still a candidate with
    the member that stands for it.
    """
    rest, chosen = np.arange(len(sketches)), []
    while len(rest):
        chosen.append(rest[0])
        rest = rest[(sketches[rest] == sketches[rest[0]]).mean(axis=1) < COVERED]
    return np.array(chosen)


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate edges from rows sorted by bucket.

    A bucket that spans batches is carried over: large sets by a cover of its members,
    small ones, which are compared by their elements, all.
    """
    carried = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        bucket, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "set"))
        sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, PLACES)
        if carried and carried[0][0] == bucket[0]:
            bucket, keys, sketches = (np.concatenate(x) for x in zip(carried, (bucket, keys, sketches), strict=True))
        bounds = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1, append=bucket[-1] - 1))
        found = [x for a, b in zip(bounds[:-1], bounds[1:], strict=True) for x in _link_bucket(keys[a:b], sketches[a:b], bool(bucket[a] & 1))]
        last = np.arange(bounds[-2], bounds[-1])
        if not bucket[-1] & 1:
            last = last[_cover(sketches[last])]
        carried = bucket[last], keys[last], sketches[last]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of each pair of sets, a few thousand elements at a time."""
    x, y = np.concatenate(left), np.concatenate(right)
    common = np.intersect1d(x, y)
    rows = [np.repeat(np.arange(len(s)), [len(v) for v in s]) for s in (left, right)]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), 2048):
        part = common[start : start + 2048]
        tables = []
        for values, row, n in ((x, rows[0], len(left)), (y, rows[1], len(right))):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            own = part[place] == values
            table = np.zeros((n, len(part)), np.float32)
            table[row[own], place[own]] = 1
            tables.append(table)
        total += tables[0] @ tables[1].T
    return total


def _compare(table: pa.Table) -> pa.Table:
    """Exact links between two blocks of a group (or within one): per set, the documents linked and one linked set."""
    block, keys, copies = (table.column(c).to_numpy() for c in ("block", "set", "copies"))
    sets = [np.frombuffer(x, np.uint32) for x in table.column("elements").to_pylist()]
    left, right = (np.flatnonzero(block == b) for b in (block.min(), block.max()))
    sizes = np.array([len(x) for x in sets], np.float32)
    common = _shared([sets[i] for i in left], [sets[i] for i in right])
    linked = common >= SIMILARITY * (sizes[left][:, None] + sizes[right] - common) - 1e-3
    within = block.min() == block.max()
    if within:
        np.fill_diagonal(linked, False)
    label = np.arange(len(keys))
    while True:  # the smallest place reachable, so that one edge for each set keeps what is connected connected
        before = label.copy()
        label[left] = np.minimum(label[left], np.where(linked, label[right], len(keys)).min(axis=1, initial=len(keys)))
        label[right] = np.minimum(label[right], np.where(linked, label[left][:, None], len(keys)).min(axis=0, initial=len(keys)))
        if (label == before).all():
            break
    links = np.zeros(len(keys), np.int64)
    links[left] = linked @ copies[right]
    if not within:
        links[right] = linked.T @ copies[left]
    return pa.table({"set": keys, "links": links, "other": keys[label]})


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", recall: float = RECALL, depth: int = DEPTH) -> DataFrame:
    """Class and number of links of every row: (``key``, class_id, n_links).

    Two texts are linked when their similarity is at least ``SIMILARITY``; words are
    compared in lower case.  A class is what links connect, named by its smallest
    key.  ``n_links`` counts the other rows linked directly, copies included.  Texts
    without words (NULL counts as empty) are linked to equal ones only.
    """
    rows = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash"), F.col(text).alias("__text"))
    runs = runs_needed(recall, depth)
    schema = "key {}, row long, hash long, size long, set long, sketch binary, short binary, elements binary, buckets array<long>".format(docs.schema[key].dataType.simpleString())
    found = written(rows.mapInArrow(partial(_describe, runs=runs, depth=depth), schema), "similar_sets")
    found = found.withColumn("set", F.when(F.col("size") > 0, F.col("set")).otherwise(F.col("hash")))

    # From here on, rows with equal sets count as one.
    sets = written(found.groupBy("set").agg(F.count("*").alias("copies"), F.min("row").alias("row"), F.min("key").alias("first_key")), "similar_sets")
    one = found.join(sets.select("row", "copies"), "row")
    members = one.select("set", F.explode("buckets").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    # Most buckets hold one set; sketches travel only for the others.
    compared = F.when(F.col("bucket").bitwiseAND(1) == 1, F.col("short")).otherwise(F.col("sketch"))
    candidates = members.join(crowded, "bucket").join(one.select("set", "sketch", "short"), "set").select("bucket", "set", compared.alias("sketch"))
    candidates = candidates.repartition("bucket").sortWithinPartitions("bucket")
    groups = written(components(candidates.mapInArrow(_link, "a long, b long")), "similar_groups")

    # Large groups are compared block by block, each pair of blocks in a task of its own.
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    wanted = written(
        groups.withColumnRenamed("node", "set").join(sizes, "component").join(sets, "set").select("row", "component", "set", "copies", "blocks", mine.alias("block")),
        "similar_groups",
    )
    dealt = (
        found.select("row", "elements").join(sent_if_small(wanted), "row")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", "set", "copies", "elements", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    )
    exact = written(dealt.groupBy("component", "x", "y").applyInArrow(_compare, "set long, links long, other long"), "similar_links")
    classes = components(exact.select(F.col("set").alias("a"), F.col("other").alias("b")))
    links = exact.groupBy("set").agg(F.sum("links").alias("links"))

    named = sets.join(classes.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    names = named.groupBy("component").agg(F.min("first_key").alias("class_id"))
    by_set = named.join(names, "component").join(links, "set", "left").select("set", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return found.select("key", "set").join(by_set, "set").select(F.col("key").alias(key), "class_id", "n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with one row of each class of near copies, columns unchanged.

    The row with the smallest ``doc_id`` stays, of equal ones the one read first.
    """
    keyed = written(docs.withColumn("__row", F.monotonically_increasing_id()), "similar_rows")
    found = near_copies(keyed, "__row").join(keyed.select("__row", "doc_id"), "__row")
    stays = found.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("least"))
    gone = found.join(stays, "class_id").where(F.col("__row") != F.col("least.__row")).select("__row")
    return keyed.join(gone, "__row", "left_anti").select(*docs.columns)


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among the documents: doc_id, class_id, n_links."""
    return near_copies(read_table(spark, tables_dir, "documents"))
