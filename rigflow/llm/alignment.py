"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes without gaps.  Within a batch every token has
a place that also says which document it is in; an as-of merge gives each token
of one side the token of the other side that covers its first byte.  Both
directions together are all overlaps.  Where tokens of both sides end at the same
byte a group ends, the smallest stretch that both sides cut out alike.

Two tokens are linked when they are in the same group.  How many documents link
two ids says how well the ids correspond.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from rigflow.llm.columns import sent_if_small, written
from rigflow.llm.textbytes import chunks
from rigflow.llm.tokens import Codebook, Ragged, load_sentencepiece, load_tokenizer, pieces, ragged, take, tokenizer_path
from rigflow.sources.tables import read_table

#: Text that a task aligns at a time, in bytes; a longer document is aligned alone.
SLICE_BYTES = 2 << 20
#: A pair of ids as one number: the first id times this, plus the second.
PAIR = 1 << 24

_COUNTS = ["n_a", "n_b", "n_overlaps", "n_groups", "n_links"]


def _byte_level_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def _byte_level_tokens(path: str) -> list[bytes]:
    tokenizer, alphabet = load_tokenizer(path, True), _byte_level_alphabet()
    size = tokenizer.get_vocab_size()
    return [bytes(alphabet[c] for c in tokenizer.id_to_token(i)) if all(c in alphabet for c in tokenizer.id_to_token(i)) else b"" for i in range(size)]


@lru_cache(maxsize=2)
def _sentencepiece_tokens(path: str) -> list[bytes]:
    model = load_sentencepiece(path)
    return [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]


def _encode_both(texts: list[str], tokenizer, model, tokens_a: list[bytes], tokens_b: list[bytes]) -> list[Ragged]:
    """Ids of both sides for texts that begin with a space; none where a side's tokens don't join to the text's bytes."""
    ids_a = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    # The model adds a space itself, but none to an empty text.
    ids_b = [x or [model.piece_to_id("▁")] for x in model.encode([t[1:] for t in texts], num_threads=1)]
    for k, text in enumerate(texts):
        raw = text.encode()
        if b"".join([tokens_a[i] for i in ids_a[k]]) != raw or b"".join([tokens_b[i] for i in ids_b[k]]) != raw:
            ids_a[k] = ids_b[k] = []
    return [ragged(ids_a), ragged(ids_b)]


def _covering(starts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each token start, which token of the other side covers it."""
    left = pd.DataFrame({"at": starts})
    right = pd.DataFrame({"at": others, "token": np.arange(len(others))})
    return pd.merge_asof(left, right, on="at")["token"].to_numpy()


def _linked(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair of ids and number of links; ``one`` and ``two`` are the overlapping tokens.

    Where a side has a single token in a group, the overlaps are the links.  In the
    other groups each different id of one side meets each different id of the other.
    """
    sizes_a, sizes_b = np.bincount(group_a), np.bincount(group_b)
    many = (sizes_a > 1) & (sizes_b > 1)
    single = ~many[group_a[one]]
    groups = [group_a[one[single]]]
    pairs = [ids_a[one[single]].astype(np.int64) * PAIR + ids_b[two[single]]]
    times = [np.ones(len(groups[0]), np.int64)]
    if many.any():
        own_a, own_b = many[group_a], many[group_b]
        a, count_a = np.unique(group_a[own_a] * PAIR + ids_a[own_a], return_counts=True)
        b, count_b = np.unique(group_b[own_b] * PAIR + ids_b[own_b], return_counts=True)
        first, last = (np.searchsorted(b // PAIR, a // PAIR, side=s) for s in ("left", "right"))
        partners = last - first
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(partners.sum()) + np.repeat(first - np.cumsum(partners) + partners, partners)
        groups.append(a[left] // PAIR)
        pairs.append(a[left] % PAIR * PAIR + b[right] % PAIR)
        times.append(count_a[left] * count_b[right])
    return tuple(np.concatenate(x) for x in (groups, pairs, times))


@lru_cache(maxsize=1)
def _written_ids(size: int) -> pa.Array:
    """Every id as text followed by each of the marks that may come after it."""
    return pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(size)])


def _group_texts(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, docs_a: np.ndarray, docs_b: np.ndarray, size: int) -> pa.Array:
    """The groups of each document as ``a1,a2|b1;a3|b2,b3``."""
    place_a = np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, side="right")
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    last_a, last_b = np.append(np.diff(group_a) > 0, True), np.append(np.diff(group_b) > 0, True)
    codes[place_a] = ids_a + size * np.where(last_a, 1, 0)
    codes[place_b] = ids_b + size * np.where(last_b, 2, 0)
    ends = docs_a + docs_b
    final = ends[1:][np.diff(ends) > 0] - 1
    codes[final] += size
    parts = _written_ids(size).take(pa.array(codes))
    bounds = np.frombuffer(parts.buffers()[1], np.int32)[: len(codes) + 1][ends]
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(bounds.copy()), parts.buffers()[2])


def _align(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    tokenizer, model = load_tokenizer(path_a, True), load_sentencepiece(path_b)
    tokens_a, tokens_b = _byte_level_tokens(path_a), _sentencepiece_tokens(path_b)
    book = Codebook(partial(_encode_both, tokenizer=tokenizer, model=model, tokens_a=tokens_a, tokens_b=tokens_b))
    lengths_a, lengths_b = (np.array([len(t) for t in x], np.int64) for x in (tokens_a, tokens_b))
    for batch in batches:
        at = batch.schema.get_field_index("__text")
        others = [i for i in range(batch.num_columns) if i != at]
        text = pc.fill_null(batch.column(at), "")
        spaced = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(" ", text, ""))
        for chunk in chunks(spaced, most_bytes=SLICE_BYTES):
            found = pieces(chunk)
            n_docs = len(found.docs) - 1
            places = book.look_up(found)[found.places]
            exact = np.diff(book.lists[0].starts)[places] > 0
            # A document with a piece that either side doesn't give back has no tokens.
            owner = np.repeat(np.arange(n_docs), np.diff(found.docs))
            whole = np.ones(n_docs, bool)
            whole[owner[~exact]] = False
            kept = whole[owner]
            docs = np.concatenate([[0], np.cumsum(np.diff(found.docs) * whole)])
            a, b = (take(x, places[kept]) for x in book.lists)
            docs_a, docs_b = a.starts[docs], b.starts[docs]
            ids_a, ids_b = a.values, b.values
            ends_a, ends_b = np.cumsum(lengths_a[ids_a]), np.cumsum(lengths_b[ids_b])
            starts_a, starts_b = ends_a - lengths_a[ids_a], ends_b - lengths_b[ids_b]
            # Documents follow each other without gaps, so a place names its document too.
            over_a, over_b = _covering(starts_a, starts_b), _covering(starts_b, starts_a)
            heads_a, heads_b = starts_b[over_a] == starts_a, starts_a[over_b] == starts_b
            one = np.concatenate([np.arange(len(ids_a)), over_b[~heads_b]])
            two = np.concatenate([over_a, np.flatnonzero(~heads_b)])
            group_a, group_b = np.cumsum(heads_a) - 1, np.cumsum(heads_b) - 1
            groups, pairs, times = _linked(ids_a, ids_b, group_a, group_b, one, two)

            doc_a = np.repeat(np.arange(n_docs), np.diff(docs_a))
            doc_of_group = doc_a[heads_a]
            order = np.lexsort((pairs, doc_of_group[groups]))
            doc, pairs, times = doc_of_group[groups][order], pairs[order], times[order]
            new = np.flatnonzero(np.append(True, (np.diff(pairs) != 0) | (np.diff(doc) != 0))[: len(pairs)])
            links = np.add.reduceat(times, new) if len(new) else times
            bounds = pa.array(np.searchsorted(doc[new], np.arange(n_docs + 1)), pa.int32())
            counts = [
                np.diff(docs_a), np.diff(docs_b), np.bincount(doc_a[one], minlength=n_docs), np.bincount(doc_of_group, minlength=n_docs),
                np.bincount(doc[new], links, minlength=n_docs).astype(np.int64),
            ]
            rows = batch.slice(chunk.first, chunk.last - chunk.first)
            yield pa.RecordBatch.from_arrays(
                [
                    *(rows.column(i) for i in others),
                    *(pa.array(x, pa.int64()) for x in counts),
                    _group_texts(ids_a, ids_b, group_a, group_b, docs_a, docs_b, max(len(tokens_a), len(tokens_b))),
                    pa.ListArray.from_arrays(bounds, pa.array(pairs[new])),
                    pa.ListArray.from_arrays(bounds, pa.array(links, pa.int32())),
                ],
                [*(batch.schema.names[i] for i in others), *_COUNTS, "groups", "pairs", "times"],
            )


def align_tokens(docs: DataFrame, keep: list[str], byte_level: str, sentencepiece: str, text: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and a sentence-piece model (b) correspond in each text.

    Both read the text after a space; special tokens written out in a text are
    plain text.  The file paths must be readable by every executor.  Returns the
    columns ``keep`` of ``docs`` with

    * ``n_a``, ``n_b``: tokens; ``n_overlaps``: pairs of tokens that share a byte;
    * ``n_groups``, ``groups``: groups, and their ids in order as ``a1,a2|b1;a3|b2,b3``;
    * ``n_links``: pairs of tokens in the same group; ``pairs`` has the different
      pairs of ids among them, each as ``a * PAIR + b``, ``times`` how often each occurs.

    One row comes back for each row, repeated ones included.  NULL and empty texts
    have no tokens, nor has a text whose bytes either side doesn't give back.
    """
    rows = docs.select(*(F.col(c).alias(f"__{i}") for i, c in enumerate(keep)), F.col(text).alias("__text"))
    added = [*(StructField(c, LongType()) for c in _COUNTS), StructField("groups", StringType()), StructField("pairs", ArrayType(LongType())), StructField("times", ArrayType(IntegerType()))]
    schema = StructType([*rows.drop("__text").schema.fields, *added])
    found = rows.mapInArrow(partial(_align, path_a=byte_level, path_b=sentencepiece), schema)
    return found.toDF(*keep, *(f.name for f in added))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each pair of ids the number of documents that link it (``n_docs``), and whether no other partner of its first id has more (``best``)."""
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs")), "pair_counts")
    first = F.expr(f"pair div {PAIR}")
    most = counts.groupBy(first.alias("first")).agg(F.max("n_docs").alias("most"))
    return counts.join(most, first == F.col("first")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame, key: str) -> DataFrame:
    """For each ``key`` of ``aligned`` (stored, one row each): ``n_best``, its links whose pair is the best of its first id, and ``count_sum``, the pairs' document counts summed over its links."""
    counts = sent_if_small(written(pair_counts(aligned), "pair_support"))
    links = aligned.select(F.col(key), F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(key, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    return links.join(counts, "pair").groupBy(key).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).cast("long").alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token correspondence of every document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256."""
    docs = read_table(spark, tables_dir, "documents")
    found = align_tokens(docs, ["doc_id"], tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    stored = written(
        found.select(F.monotonically_increasing_id().alias("row"), "doc_id", *_COUNTS, "pairs", "times", digest.alias("groups_sha256")), "token_alignment"
    )
    return stored.drop("pairs", "times").join(link_support(stored, "row"), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256", "n_overlaps",
    )
