"""Token ids from shared chunks against the tokenizer itself on whole texts."""

import hashlib
import random

from tokenizers import Tokenizer

from rigflow.llm import encoding
from rigflow.llm.tokens import load_tokenizer, tokenizer_path

FILE = tokenizer_path("word_bpe_49k.json")


def made_up_texts():
    rng = random.Random(5)
    words = ["Héllo", "WORLD's", "don't", "x<|endoftext|>y", "<|endoftext|>", "éa", "́", "12,345", "日本語", "🙂🙂", "''s", "ΑΣ", "İ", "▁"]
    gaps = [" ", "  ", "\n", " \n ", "\t", " ", "  ", "　 ", "  ", "\x00 ", "\x1f "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(80)]
    runs = ["".join(rng.choice(alphabet) for _ in range(n)) for n in (1025, 3000, 9000) for alphabet in ("abcdeth", "ab12-_.'s", "0123456789abcdef", "中文字汉é'ſ", "=", "a<|endoftext|>")]
    return [None, "", " ", "\n", *texts, *texts[:3], *runs, "a " + runs[1] + " b", "word " * 30_000]


def test_ids_and_decoded_text_equal_the_tokenizer(spark):
    texts = made_up_texts()
    plain = Tokenizer.from_file(FILE)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "ids long, text string").repartition(3)
    found = encoding.encode_texts(rows.withColumnRenamed("ids", "n"), ["n"], FILE)
    got = {r.n: (r.ids, r.decoded) for r in encoding.decode_ids(found, FILE).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (want, plain.decode(want, skip_special_tokens=False)), repr(text)[:200]


def test_long_runs_are_put_together_from_chunks():
    tokenizer, rng = load_tokenizer(FILE, False), random.Random(8)
    for _ in range(150):
        alphabet = rng.choice(["aeioutnshr", "ab'sldm", "x-<|>endoft", "éáñ", "0a=/+"])
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(200, 3000)))
        assert encoding._encode_run(tokenizer, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_no_rows(spark):
    assert encoding.encode_texts(spark.createDataFrame([], "a long, text string"), ["a"], FILE).collect() == []


def test_documents(spark, sf001):
    plain = Tokenizer.from_file(FILE)
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = encoding.run_token_round_trip(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), plain.decode(ids, skip_special_tokens=False))]
        assert list(r) == [r.doc_id, len(ids), *digests]
