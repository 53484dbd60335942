"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is
bound into one vector by multiplying the letters' vectors, each permuted by its
place in the run; a text's vector is the bundle (sum) of its runs, and a
language's prototype is the bundle of the unit vectors of its labelled texts.
A text gets the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm.columns import held_out, learnable
from rigflow.llm.textbytes import Chunk, chunks
from rigflow.sources.tables import read_table

UNDETERMINED = "und"
DIMENSIONS = 512
_CLASSES = 64
_DOCS = 512


@cache
def _letter_classes() -> np.ndarray:
    """Class of each code point of the basic plane: 0 for what is no letter, upper and lower case alike."""
    out = np.zeros(1 << 16, np.uint32)
    for c in range(1 << 16):
        ch = chr(c)
        if ch.isalpha():
            low = ord(ch.lower()[0])
            out[c] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % (1 << 32) % (_CLASSES - 27)
    return out


@cache
def _letter_vectors(dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors as they enter a run at its first, second and third place."""
    signs = np.random.default_rng(7).integers(0, 2, (_CLASSES, dimensions)).astype(np.float32) * 2 - 1
    return np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1), signs


def _classes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Letter class of each code point, and where each document starts among them."""
    points = np.frombuffer(chunk.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
    table = _letter_classes()
    classes = table[np.minimum(points, 0xFFFF)]
    for i in np.flatnonzero(points > 0xFFFF):
        classes[i] = 27 + int(points[i]) % (_CLASSES - 27) if chr(points[i]).isalpha() else 0
    return classes, before[chunk.offsets]


def text_vectors(chunk: Chunk, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vector of each document, and whether it has a letter at all."""
    classes, docs = _classes(chunk)
    n = len(docs) - 1
    sizes = np.diff(docs)
    has = np.add.reduceat(np.append(classes > 0, False).astype(np.int64), docs[:-1]) * (sizes > 0) > 0
    # A blank on either side, so that one-letter texts have a run too; blanks between documents keep them apart.
    padded = np.zeros(len(classes) + 2 * n, np.uint32)
    owner = np.repeat(np.arange(n, dtype=np.uint32), sizes)
    padded[np.arange(len(classes)) + 2 * owner.astype(np.int64) + 1] = classes
    runs = (padded[:-2] << 12) | (padded[1:-1] << 6) | padded[2:] if len(padded) > 2 else np.zeros(0, np.uint32)
    owners = np.repeat(np.arange(n, dtype=np.uint32), sizes + 2)[1:-1] if len(padded) > 2 else runs
    keep = (runs & 0xFFF) | (runs >> 12) != 0
    keep &= (runs >> 6) & 63 != 0
    runs, owners = runs[keep], owners[keep]
    keys = np.sort((owners << np.uint32(18)) | runs)
    new = np.flatnonzero(np.diff(keys, prepend=np.uint32(0xFFFFFFFF)) != 0) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    grams, place = np.unique(keys & np.uint32(0x3FFFF), return_inverse=True)
    first, second, third = _letter_vectors(dimensions)
    bound = first[grams >> 12] * second[(grams >> 6) & 63] * third[grams & 63]
    table = np.zeros((n, len(grams)), np.float32)
    table[keys >> np.uint32(18), place] = counts
    vectors = table @ bound
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), has


def _bundle(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """One vector for each language seen in a partition: the sum of its texts' vectors."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for chunk in chunks(batch.column("text"), _DOCS):
            vectors, has = text_vectors(chunk, dimensions)
            own = langs[chunk.first : chunk.last]
            for lang in set(own[has]):
                sums[lang] = sums.get(lang, 0) + vectors[has & (own == lang)].sum(axis=0, dtype=np.float64)
    if sums:
        names = sorted(sums)
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([sums[x].tolist() for x in names])], ["lang", "vector"])


def learn_profiles(labelled: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Unit prototype of each language of ``labelled`` (text, lang); rows without either are left out.

    Only one vector per language reaches the driver, whatever the number of texts.
    """
    sums = (
        labelled.select("text", "lang")
        .where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .mapInArrow(partial(_bundle, dimensions=dimensions), "lang string, vector array<double>")
        .select("lang", F.posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
    )
    profiles: dict[str, np.ndarray] = {}
    for lang, place, value in sums.collect():
        profiles.setdefault(lang, np.zeros(dimensions))[place] = value
    return {k: (v / max(np.linalg.norm(v), 1e-9)).astype(np.float32) for k, v in sorted(profiles.items())}


def _compare(batches: Iterator[pa.RecordBatch], names: list[str], prototypes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, scores = [], []
        for chunk in chunks(batch.column("__text"), _DOCS):
            vectors, has = text_vectors(chunk, prototypes.shape[1])
            cosines = vectors @ prototypes.T
            best = cosines.argmax(axis=1)
            langs += [names[b] if h else UNDETERMINED for b, h in zip(best, has, strict=True)]
            scores.append(np.where(has, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64))
        kept = [c for c in batch.schema.names if c != "__text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
            [*kept, "lang_pred", "lang_score"],
        )


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (cosine with the winning prototype, 0 to 1).

    A text that is NULL or has no letter gets ``und`` and 0, as does every text
    when there is no profile.  Ties go to the alphabetically first language.
    ``docs`` may hold any other columns except the two that are added, which are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    if not profiles:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    schema = docs.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    names = sorted(profiles)
    compare = partial(_compare, names=names, prototypes=np.stack([profiles[x] for x in names]))
    return docs.withColumn("__text", F.col(text)).mapInArrow(compare, schema)


def run_language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score.

    Profiles come from two thirds of the documents, chosen by a hash of the id;
    ``held_out`` marks the rest.
    """
    docs = read_table(spark, tables_dir, "documents")
    profiles = learn_profiles(docs.where(learnable(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")).select("doc_id", "held_out", "text"), profiles)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def keep_identified(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learned languages, columns unchanged.

    Rejected are texts without a letter and texts that point away from every
    prototype (no positive cosine).  A short text's cosine is low in any
    language, so no higher bar is set.
    """
    known = identify(docs, profiles).where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") > 0))
    return known.select(*docs.columns)
