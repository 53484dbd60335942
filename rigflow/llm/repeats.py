"""Remove passages that occurred before, by a distributed merge of sorted suffixes.

A passage of ``LENGTH`` bytes counts as repeated when it also starts earlier in the
corpus.  Sorting every suffix of every text is not needed to find them: each
passage has an anchor, the place inside it with the smallest hash of ``GRAM`` bytes,
and equal passages have equal anchors at the same distance.  So only suffixes that
start at an anchor seen more than once are sorted.  Tasks sort runs of them and
send them front-coded (without the prefix shared with the suffix before); the
receiving task merges its runs with a loser tree that compares two suffixes only
beyond the prefix they are known to share.  Neighbours in the merged order that
share an anchor are then searched for equal passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm.columns import written
from rigflow.llm.textbytes import _RADIX, _RADIX_INVERSE, Chunk, byte_values, chunks, mix
from rigflow.sources.tables import read_table

LENGTH = 100
GRAM = 32
BEFORE = LENGTH - GRAM
FILTER_BITS = 1 << 26
#: Suffixes searched for equal passages at once.
SEARCHED = 5_000

_VALUES = byte_values(np.ones(256, bool), fold_case=False)
_LAST = np.iinfo(np.int64).max


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[: len(x) - step], x[step:])
        done += step
    return x


def _anchors(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every passage inside a document: its start, its anchor's place and the anchor's hash."""
    data, n = chunk.data, len(chunk.data)
    room = np.repeat(chunk.offsets[1:], np.diff(chunk.offsets)) - np.arange(n)
    starts = np.flatnonzero(room >= LENGTH)
    if len(starts) == 0:
        return starts, starts, np.zeros(0, np.uint64)
    hashes, power, done = _VALUES[data], _RADIX, 1
    while done < GRAM:
        hashes = hashes[: len(hashes) - done] + hashes[done:] * np.uint64(power)
        power, done = power * power % (1 << 64), done * 2
    hashes = mix(hashes)
    # With its place in the low bits, the first of equal hashes is the smallest.
    low = np.uint64((1 << 26) - 1)
    least = _sliding_min((hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low), BEFORE + 1)[starts]
    places = starts + (((least & low).astype(np.int64) - starts) & int(low))
    return starts, places, hashes[places]


def _anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("__text")):
            _, places, hashes = _anchors(chunk)
            new = np.flatnonzero(np.diff(places, prepend=-1))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64))], ["anchor"])


def _repeated_anchors(texts: DataFrame) -> np.ndarray:
    """Bitmap of the anchors that occur more than once: 8 MB, whatever the corpus; false hits only cost time."""
    anchors = texts.mapInArrow(_anchor_hashes, "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    bit = F.col("anchor").bitwiseAND(FILTER_BITS - 1)
    words = anchors.groupBy(F.shiftright(bit, 6).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(anchor & 63 as int))")).alias("bits"))
    table = np.zeros(FILTER_BITS // 64, np.int64)
    found = words.toArrow()
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint8)


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two different suffixes that share ``known`` bytes."""
    x = int.from_bytes(a[known:]) ^ int.from_bytes(b[known:])
    return LENGTH - (x.bit_length() + 7) // 8 if x else LENGTH


def _sorted_runs(batches: Iterator[pa.RecordBatch], known: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Front-coded runs of the suffixes at repeated anchors, one for each receiving part.

    What travels with a suffix: the bytes before it, its text's key and hash, its
    place, and how far before it the passages start that it is the anchor of.
    """
    bits = np.uint64(FILTER_BITS - 1)
    for batch in batches:
        ids = [np.asarray(batch.column(c)) for c in ("key", "hash")]
        for chunk in chunks(batch.column("__text"), most_bytes=4 << 20):
            starts, places, hashes = _anchors(chunk)
            at = hashes & bits
            own = known[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0
            starts, places, hashes = starts[own], places[own], hashes[own]
            if len(starts) == 0:
                continue
            new = np.flatnonzero(np.diff(places, prepend=-1))
            farthest, nearest = places[new] - starts[new], places[new] - starts[np.append(new[1:], len(starts)) - 1]
            places, part = places[new], (hashes[new] >> np.uint64(26)) % np.uint64(parts)
            doc = np.searchsorted(chunk.offsets, places, side="right") - 1
            meta = np.stack([*(x[chunk.first + doc] for x in ids), places - chunk.offsets[doc], farthest, nearest], axis=1).astype(np.int64)
            text = bytes(BEFORE) + chunk.data.tobytes() + bytes(LENGTH)
            rows = []
            for p in np.unique(part):
                mine = np.flatnonzero(part == p)
                tails = [text[i : i + LENGTH] for i in (places[mine] + BEFORE).tolist()]
                order = sorted(range(len(mine)), key=tails.__getitem__)
                shared, coded, before = bytearray(), [], None
                for i in order:
                    same = 0 if before is None else _common(before, tails[i], 0)
                    shared.append(same)
                    coded.append(tails[i][same:])
                    before = tails[i]
                mine = mine[order]
                heads = b"".join(text[i : i + BEFORE] for i in places[mine].tolist())
                rows.append((int(p), bytes(shared), b"".join(coded), heads, meta[mine].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["part", "shared", "tails", "heads", "meta"])


def _decoded(run: int, shared: bytes, tails: bytes) -> Iterator[tuple[int, bytes, int, int]]:
    """(prefix shared with the one before, suffix, run, number in the run) of a front-coded run."""
    suffix, at = b"", 0
    for i, same in enumerate(shared):
        suffix = suffix[:same] + tails[at : at + LENGTH - same]
        at += LENGTH - same
        yield same, suffix, run, i


def merge_runs(runs: list[Iterator[tuple[int, bytes, int, int]]]) -> Iterator[tuple[int, bytes, int, int]]:
    """Merge sorted runs with a loser tree; each item comes with the prefix it shares with the one before.

    Every item in the tree knows its common prefix with the last winner.  Of two
    items the one that shares more comes first; only if they share the same, their
    bytes are compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    end = (-1, b"", -1, -1)
    runs = runs + [iter(())] * (size - len(runs))
    losers = [end] * size

    def play(a, b):
        """(winner, loser); the loser's prefix is then the one shared with the winner."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        same = a[0]
        if a[1][same:] > b[1][same:]:
            a, b = b, a
        return a, (_common(a[1], b[1], same), *b[1:])

    def build(node: int):
        if node >= size:
            return next(runs[node - size], end)
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while winner[0] >= 0:
        yield winner
        node = winner[2] + size
        winner = next(runs[winner[2]], end)
        while node > 1:
            node //= 2
            winner, losers[node] = play(winner, losers[node])


def _repeated(strings: np.ndarray, meta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of repeated passages, as rows (key, hash, first, last), among suffixes with their bytes before.

    Also returns which suffixes hold the first occurrence of a passage: the only
    ones that later suffixes have to be compared with.
    """
    order = np.lexsort((meta[:, 2], meta[:, 1], meta[:, 0]))
    strings, meta = strings[order], meta[order]
    powers = np.full(strings.shape[1], _RADIX, np.uint64)
    inverses = np.full(BEFORE + 1, _RADIX_INVERSE, np.uint64)
    powers[0] = inverses[0] = 1
    sums = np.cumsum(_VALUES[strings] * np.multiply.accumulate(powers), axis=1, dtype=np.uint64)
    sums = np.pad(sums, ((0, 0), (1, 0)))
    hashes = mix((sums[:, LENGTH:] - sums[:, : BEFORE + 1]) * np.multiply.accumulate(inverses) + np.arange(BEFORE + 1, dtype=np.uint64))
    back = BEFORE - np.arange(BEFORE + 1)
    row, place = np.nonzero((back <= meta[:, 3:4]) & (back >= meta[:, 4:5]))
    keys = hashes[row, place]
    by_key = np.argsort(keys, kind="stable")
    new = np.append(True, keys[by_key][1:] != keys[by_key][:-1])
    first = row[by_key][np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    # A repeated row of the table is the same text, not an earlier one.
    later = np.zeros(len(keys), bool)
    later[by_key] = (meta[first, :3] != meta[row[by_key], :3]).any(axis=1)
    firsts = order[np.unique(row[by_key][new])]
    row, place = row[later], place[later]
    heads = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
    tails = np.append(heads[1:], len(row))[: len(heads)] - 1
    own = meta[row[heads]]
    return np.stack([own[:, 0], own[:, 1], own[:, 2] - back[place[heads]], own[:, 2] - back[place[tails]]], axis=1), firsts


def _merge(table: pa.Table) -> pa.Table:
    """Merge the runs of a part and return the starts of the repeated passages."""
    shared, tails, heads, meta = (table.column(c).to_pylist() for c in ("shared", "tails", "heads", "meta"))
    meta = [np.frombuffer(x, np.int64).reshape(-1, 5) for x in meta]
    strings, picked, found = [], [], [np.zeros((0, 4), np.int64)]

    def search() -> np.ndarray:
        spans, firsts = _repeated(np.frombuffer(b"".join(strings), np.uint8).reshape(-1, BEFORE + LENGTH), np.array(picked))
        found.append(spans)
        return firsts

    limit = SEARCHED
    for same, suffix, run, i in merge_runs([_decoded(r, s, t) for r, (s, t) in enumerate(zip(shared, tails, strict=True))]):
        if len(strings) >= SEARCHED and same < GRAM:
            search()
            strings, picked, limit = [], [], SEARCHED
        elif len(strings) >= limit:
            # Many suffixes share this anchor: go on with the first occurrences alone.
            firsts = search()
            strings, picked = [strings[j] for j in firsts], [picked[j] for j in firsts]
            limit = max(SEARCHED, 2 * len(strings))
        strings.append(heads[run][i * BEFORE : (i + 1) * BEFORE] + suffix)
        picked.append(meta[run][i])
    if strings:
        search()
    return pa.table(dict(zip(("key", "hash", "first", "last"), np.concatenate(found).T, strict=True)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the repeated bytes of each text."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("__text"), batch.column("spans"), strict=True):
            data = (text.as_py() or "").encode()
            gone = np.zeros(len(data) + 1, np.int64)
            if spans.is_valid:
                np.add.at(gone, spans.values.field("first").to_numpy(), 1)
                np.add.at(gone, spans.values.field("last").to_numpy() + LENGTH, -1)
            gone = np.cumsum(gone)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(x, t) for x, t in zip(columns, types, strict=True))], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the bytes of repeated passages: (``key``, n_bytes, n_removed, n_spans, kept).

    A byte goes if a passage of ``LENGTH`` bytes over it also starts earlier: in a text
    with a smaller ``key`` (a whole number; NULL is the largest) or further up in the
    same text.  Texts that share a key are ordered by their hash; repeated rows with
    equal key and text are one text and get one result.  ``kept`` is binary, as cuts may
    split characters.  NULL counts as empty.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("key"), F.xxhash64(body).alias("hash"), F.col(key).alias("id"), body.alias("__text"))
    known = spark.sparkContext.broadcast(_repeated_anchors(rows.select("__text")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = partial(_sorted_runs_with, known=known, parts=parts)
    runs = rows.drop("id").mapInArrow(sort, "part long, shared binary, tails binary, heads binary, meta binary")
    repeated = runs.groupBy("part").applyInArrow(_merge, "key long, hash long, first long, last long")
    spans = written(repeated.groupBy("key", "hash").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "repeats")
    schema = f"id {docs.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return rows.join(spans, ["key", "hash"], "left").select("id", "__text", "spans").mapInArrow(_cut, schema).withColumnRenamed("id", key)


def _sorted_runs_with(batches: Iterator[pa.RecordBatch], known, parts: int) -> Iterator[pa.RecordBatch]:
    return _sorted_runs(batches, known.value, parts)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occurred before: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
