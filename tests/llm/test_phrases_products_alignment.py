"""Collocations, inner products and token alignment against plain counts."""

import hashlib
import os
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest

from barlake.llm import collocations, inner_product, token_alignment


@pytest.mark.parametrize("bits", [64, 10])
def test_collocations_equal_a_plain_count(spark, bits):
    """With 10-bit fingerprints nearly all phrases share theirs with others."""
    rng = random.Random(1)
    words = [f"w{k}" for k in range(12)] + ["New York City", "É\tb", "x,y", "end.\nA"]
    rows = [(k, " ".join(rng.choices(words, k=60)), rng.choice(["en", "de", None])) for k in range(60)]
    rows += [(60, None, "en"), (61, "", None), (0, rows[0][1], rows[0][2])]
    f, want = defaultdict(Counter), []
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                f[lang or "und"].update(zip(*(w[k:] for k in range(size))))
    for lang, c in f.items():
        own, around = [], Counter()
        some = {p: a for p, a in c.items() if len(p) > 1 and a >= 10}
        for p, a in some.items():
            for part in (p[:2], p[1:]) if len(p) > 2 else ():
                around[part] = max(around[part], a)
        for p, a in some.items():
            if not around[p] or 100 * around[p] < 50 * a:
                score, _, left, right = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in c.items() if len(p) == 1)
        want += [(lang, k + 1, p.decode(), -a, x, y, n, -s) for k, (s, a, p, x, y) in enumerate(sorted(own)[:50])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, collocations.mine_collocations(docs, top=50, bits=bits).collect())) == sorted(want)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_inner_products_are_exact(spark, monkeypatch):
    """Several shards and blocks, equal vectors, other lengths and unusable ones."""
    for name, size in (("SHARD_VALUES", 900), ("QUERY_VALUES", 100), ("BLOCK_ROWS", 16)):
        monkeypatch.setattr(inner_product, name, size)
    x = np.random.default_rng(5).normal(size=(300, 8)) / 3
    x[100:140] = x[7]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(400, None), (420, [None] * 8), (440, [float("nan")] * 8), (460, [1.0, 2.0])]
    own, want = np.floor(64 * x).astype(int), []
    for q in range(0, 300, 20):
        best = sorted((-int(own[q] @ v), k) for k, v in enumerate(own) if k != q)[:5]
        want += [(q, rank + 1, k, -s) for rank, (s, k) in enumerate(best)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, inner_product.top_inner_products(vectors, k=5).collect())) == want
    assert inner_product.top_inner_products(vectors.limit(0)).count() == 0


def test_alignment_equals_whole_texts(spark, monkeypatch):
    """Groups and counts from tokens of whole texts, with odd white space and long runs; in many small runs."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "WIDE", 4)
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f, open(f"{folder}/piece_bpe_32k.model", "rb") as g:
        first, second = f.read(), g.read()
    a, b = Tokenizer.from_str(first), SentencePieceProcessor(model_proto=second)
    a.encode_special_tokens = True
    texts = ["An unaligned tokenization", "  two  spaces \n\n end ", "a \n  b", "x▁y", None, "", "ab" * 300 + " z", "<s> <|endoftext|>",
             "naïve 　 x", "1 2  3\t4", "An unaligned word", "An unaligned word"]
    sizes = [{i: len(t) for t, i in a.get_vocab(False).items()}, {}]
    for i in range(b.get_piece_size()):
        sizes[1][i] = 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
    rows, counts = [], Counter()
    for text in texts:
        groups, links = [], Counter()
        if text and "▁" not in text:
            sides = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
            ends = [np.cumsum([n[i] for i in ids]).tolist() for ids, n in zip(sides, sizes)]
            start = [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                stop = [e.index(end) + 1 for e in ends]
                groups.append([ids[i:j] for ids, i, j in zip(sides, start, stop)])
                links.update((x, y) for x in groups[-1][0] for y in groups[-1][1])
                start = stop
        counts.update(links.keys())
        rows.append((groups, links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    got = token_alignment.align_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), first, second)
    for r, (groups, links) in zip(sorted(got.collect()), rows):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert (r.n_groups, r.n_links, r.count_sum) == (len(groups), sum(links.values()), sum(n * counts[k] for k, n in links.items()))
        assert r.n_best == sum(n for k, n in links.items() if counts[k] == best[k[0]])


def test_alignment_starts_no_threads():
    code = """
import os
from barlake.llm.token_alignment import Aligner
folder = os.environ["TOKENIZER_DIR"]
with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f, open(f"{folder}/piece_bpe_32k.model", "rb") as g:
    aligner = Aligner(f.read(), g.read())
before = len(os.listdir("/proc/self/task"))
aligner.align([" ".join(f"word{k}" for k in range(12000))])
assert len(aligner.rows) == 12000
print(len(os.listdir("/proc/self/task")) - before)
"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    assert subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True).stdout == "0\n"
