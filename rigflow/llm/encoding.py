"""Encoding documents to token ids and back, with pieces that documents share encoded once.

Texts are cut into content-defined chunks, identified by a rolling hash of their
bytes: at white space first, and inside a run without white space wherever the
hash of the last characters says so.  Spark counts the chunks of all documents; the
most used ones are encoded once and sent to every task.  A task encodes each
other chunk when it first meets it.

No token crosses white space, so those joins need no repair.  Inside a long run
neighbouring chunks are encoded together, two by two, and the run's ids are put
together where two neighbouring pairs agree on two tokens in a row; pairs that
don't agree are encoded again with one more chunk until they do.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from rigflow.llm.textbytes import chunks
from rigflow.llm.tokens import Codebook, Ragged, from_arrow, load_tokenizer, pieces, ragged, take, tokenizer_path
from rigflow.sources.tables import read_table

#: Text that a task works on at a time, in bytes; a longer document is worked on alone.
SLICE_BYTES = 2 << 20
#: Chunks sent to every task: so many at most, of so many characters at most, some MB in all.
SHARED_CHUNKS = 1 << 18
SHARED_LENGTH = 48
#: Runs without white space beyond this length are cut further, into chunks of about ``CHUNK`` characters.
LONG_RUN = 1024
CHUNK = 128


def _run_chunks(text: str) -> list[str]:
    """A long run cut where the rolling hash of the last four characters is 0 modulo ``CHUNK``; no chunk is shorter than 32."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    rolled = codes.copy()
    for back in (1, 2, 3):
        rolled[back:] = rolled[back:] + codes[:-back] * np.uint64(0x9E3779B97F4A7C15 >> (8 * back) | 1)
    rolled *= np.uint64(0xD6E8FEB86659FD93)
    cuts, last = [0], 0
    for at in np.flatnonzero((rolled >> np.uint64(40)) % np.uint64(CHUNK) == 0).tolist():
        if at - last >= 32 and len(text) - at >= 32:
            cuts.append(at)
            last = at
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def _encode_run(tokenizer, text: str) -> list[int]:
    """Ids of a long run, put together from encodings of neighbouring chunks.

    Which tokens may follow each other depends on the two alone.  So where two
    encodings agree on a pair, one may go on as the other does.
    """
    parts = _run_chunks(text)
    ends = np.cumsum([len(p) for p in parts]).tolist()
    begins = [0, *ends]

    def tokens(begin: int, end: int) -> list[tuple[int, int, int]]:
        found = tokenizer.encode(text[begin:end], add_special_tokens=False)
        return [(i, a + begin, b + begin) for i, (a, b) in zip(found.ids, found.offsets)]

    held = tokens(0, ends[min(1, len(parts) - 1)])
    for last in range(2, len(parts)):
        for first in range(last - 1, -1, -1):  # one more chunk each time the two don't agree
            following = tokens(begins[first], ends[last])
            low = bisect_left(held, begins[first], key=lambda t: t[1]) if first else len(held)
            places = {pair: k for k, pair in enumerate(zip(following, following[1:]))}
            met = next((k for k in range(low, len(held) - 1) if (held[k], held[k + 1]) in places), None)
            if met is not None:
                held[met + 1 :] = following[places[held[met], held[met + 1]] + 1 :]
                break
        else:
            held = following
    return [i for i, _, _ in held]


def _encode_all(tokenizer, texts: list[str]) -> list[list[int]]:
    found = [x.ids for x in tokenizer.encode_batch_fast([t if len(t) <= LONG_RUN else "" for t in texts], add_special_tokens=False)]
    for k, text in enumerate(texts):
        if len(text) > LONG_RUN:
            found[k] = _encode_run(tokenizer, text)
    return found


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short chunks that a slice of text holds more than once, with how often it does."""
    for batch in batches:
        for chunk in chunks(batch.column(0), most_bytes=SLICE_BYTES):
            found = pieces(chunk)
            uses = np.bincount(found.places, minlength=len(found.distinct))
            sizes = np.diff(np.frombuffer(found.distinct.buffers()[1], np.int32)[: len(uses) + 1])
            own = np.flatnonzero((uses > 1) & (sizes <= SHARED_LENGTH))
            yield pa.RecordBatch.from_arrays([found.distinct.take(pa.array(own)), pa.array(uses[own])], ["chunk", "uses"])


def _encode_chunks(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = _encode_all(load_tokenizer(path, False), batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["chunk", "ids"])


def _shared(table: pa.Table) -> tuple[np.ndarray, list[Ragged]]:
    """Hashes and ids of encoded chunks."""
    texts = table.column("chunk").combine_chunks()
    hashes = [np.zeros(0, np.uint64)]
    for chunk in chunks(texts):
        found = pieces(chunk)
        hashes.append(found.hashes[found.places])
    return np.concatenate(hashes), [from_arrow(table.column("ids").combine_chunks())]


def _decoded(tokenizer, ids: pa.Array) -> pa.Array:
    """The text of each list of ids."""
    found, texts = from_arrow(ids), []
    for k in range(0, len(ids), 256):
        starts = found.starts[k : k + 257]
        flat = found.values[starts[0] : starts[-1]].tolist()
        starts = (starts - starts[0]).tolist()
        texts += tokenizer.decode_batch([flat[a:b] for a, b in zip(starts, starts[1:])], skip_special_tokens=False)
    return pa.array(texts, pa.string())


def _encode(batches: Iterator[pa.RecordBatch], path: str, shared: tuple[np.ndarray, list[Ragged]], decoded: bool) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(path, False)
    book = Codebook(lambda texts: [ragged(_encode_all(tokenizer, texts))], *shared)
    for batch in batches:
        at = batch.schema.get_field_index("__text")
        others = [i for i in range(batch.num_columns) if i != at]
        for chunk in chunks(batch.column(at), most_bytes=SLICE_BYTES):
            found = pieces(chunk)
            places = book.look_up(found)
            ids = take(book.lists[0], places[found.places])
            lists = pa.ListArray.from_arrays(pa.array(ids.starts[found.docs], pa.int32()), pa.array(ids.values, pa.int32()))
            rows = batch.slice(chunk.first, chunk.last - chunk.first)
            more = {"ids": lists} | ({"decoded": _decoded(tokenizer, lists)} if decoded else {})
            yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in others), *more.values()], [*(batch.schema.names[i] for i in others), *more])


def encode_texts(docs: DataFrame, keep: list[str], tokenizer: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``ids``, the token ids of the whole text; with ``decoded`` also the text they decode to, as ``decode_ids`` gives it.

    ``tokenizer`` is a file of the tokenizers library that every executor can
    read; its tokens must not cross white space.  The ids are those of its
    ``encode`` without the special tokens that it would add; special tokens
    written out in a text are found as it finds them.  One row comes back for each
    row, repeated ones included; a NULL or empty text has an empty list.
    """
    texts = docs.select(F.col(text).alias("text"))
    uses = texts.mapInArrow(_uses, "chunk string, uses long").groupBy("chunk").agg(F.sum("uses").alias("uses"))
    most_used = uses.orderBy(F.desc(F.col("uses") * F.length("chunk")), "chunk").limit(SHARED_CHUNKS).select("chunk")
    shared = most_used.repartition(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(partial(_encode_chunks, path=tokenizer), "chunk string, ids array<int>")
    rows = docs.select(*(F.col(c).alias(f"__{i}") for i, c in enumerate(keep)), F.col(text).alias("__text"))
    added = [StructField("ids", ArrayType(IntegerType())), *([StructField("decoded", StringType())] if decoded else [])]
    encode = partial(_encode, path=tokenizer, shared=_shared(shared.toArrow()), decoded=decoded)
    return rows.mapInArrow(encode, StructType([*rows.drop("__text").schema.fields, *added])).toDF(*keep, *(f.name for f in added))


def _decode(batches: Iterator[pa.RecordBatch], path: str, at: int) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(path, False)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(tokenizer, batch.column(at))], [*(str(i) for i in range(batch.num_columns)), "decoded"])


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that the tokenizer makes of each list of ids, special tokens included; a NULL or empty list gives an empty text."""
    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])
    return encoded.mapInArrow(partial(_decode, path=tokenizer, at=encoded.columns.index(ids)), schema)


def run_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    docs = read_table(spark, tables_dir, "documents")
    return encode_texts(docs, ["doc_id"], tokenizer_path("word_bpe_49k.json"), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
