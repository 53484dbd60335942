"""Token alignment against comparing every pair of tokens."""

import hashlib
import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rigflow.llm.alignment import align_tokens, run_token_alignment
from rigflow.llm.tokens import tokenizer_path

A, B = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


class Plain:
    def __init__(self):
        self.a, self.b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
        self.a.encode_special_tokens = True

    def spans(self, text):
        """Ids and ends of both sides' tokens, or None where the bytes differ."""
        whole = (" " + text).encode()
        ids_b = self.b.encode(text)
        raw = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [self.b.id_to_piece(i)]]
        if not text or b"".join(raw) != whole:
            return None
        found = self.a.encode(" " + text, add_special_tokens=False)
        sizes = [len(t) for t in found.tokens]  # one character a byte
        assert sum(sizes) == len(whole)
        ends = lambda lengths: list(accumulate(lengths))
        return found.ids, ends(sizes), ids_b, ends([len(r) for r in raw])

    def groups(self, text):
        found = self.spans(text)
        if found is None:
            return []
        ids_a, ends_a, ids_b, ends_b = found
        shared = sorted(set(ends_a) & set(ends_b))
        out = {end: ([], []) for end in shared}
        for side, (ids, ends) in enumerate([(ids_a, ends_a), (ids_b, ends_b)]):
            for i, end in zip(ids, ends):
                out[shared[bisect_left(shared, end)]][side].append(i)
        return list(out.values())


def brute_force(texts):
    plain = Plain()
    groups = [plain.groups(t or "") for t in texts]
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    holding = Counter(pair for found in links for pair in found)
    most = Counter()
    for (a, _), n in holding.items():
        most[a] = max(most[a], n)
    for g, found in zip(groups, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        yield (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), found.total(),
            sum(n for (a, b), n in found.items() if holding[a, b] == most[a]), sum(n * holding[pair] for pair, n in found.items()),
            hashlib.sha256(written.encode()).hexdigest() if g else "",
        )


def test_alignment_equals_comparing_all_tokens(spark, tmp_path):
    rng = random.Random(4)
    words = ["Hello", "über", "naïveté", "日本語のテキスト", "🙂", "x▁y", "<|endoftext|>", "<s>", "1234567", "don't", "----", "aaaaaaaaaaaaaaaaaaa", "́", "internationalisation", "\x00"]
    text = lambda n, some: "".join(rng.choice(some) + rng.choice([" ", "  ", "\n", "\n\n  ", "\t ", "  ", "　 ", ""]) for _ in range(n))
    usual = [w for w in words if "▁" not in w]
    texts = [None, "", " ", "   ", "\n", *(text(rng.randrange(40), words if k % 5 == 0 else usual) for k in range(120)), text(2000, usual)]
    texts += texts[5:9]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:8] for r in run_token_alignment(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(texts))] == list(brute_force(texts))


def test_clashing_names_and_no_rows(spark):
    rows = spark.createDataFrame([(7, "a b")], "n_a long, text string")
    assert align_tokens(rows, ["n_a"], A, B).toDF("key", *"abcdefgh").select("key", "a", "b").collect() == [(7, 2, 2)]
    assert align_tokens(rows.limit(0), ["n_a"], A, B).collect() == []


def test_documents(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    got = run_token_alignment(spark, sf001).orderBy("doc_id").collect()
    assert [tuple(r)[1:8] for r in got] == list(brute_force([t for _, t in texts]))
