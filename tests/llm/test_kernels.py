"""Kernels against brute force, on small made-up texts."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from barlake.llm import bpe_codec, decontaminate, set_join, suffix_dedup, token_counts
from barlake.llm.suffix_array import suffix_array

ODD = ["", " ", "a ", " a  b", "\n", "▁ a▁", "日本語 テキスト", "A\x1cB c", "it's 'tis", "“.” a.“b", "<|endoftext|>x <|ENDOFTEXT|>"]


def made_up(n, letters="ab zQ'st.,!1 2\n\t  éñß“”▁日<|>", size=60, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(0, size))) for _ in range(n)]


def test_suffix_array_equals_sorted_suffixes():
    for text in made_up(500, "abc", 15):
        codes = [*text.encode()]
        assert suffix_array(codes) == sorted(range(len(codes)), key=lambda i: codes[i:])


def test_token_counts_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        counter = token_counts.FragmentCounter(f.read())
    texts = ODD + made_up(500)
    assert list(counter.counts(texts)) == [len(x) for x in counter.model.encode(texts)]


def test_codec_equals_the_library():
    codec = bpe_codec.FragmentCodec(bpe_codec.vocabulary_spec())
    for text in ODD + made_up(500):
        ids = codec.tokenizer.encode(text, add_special_tokens=False).ids
        decoded = codec.tokenizer.decode(ids, skip_special_tokens=False).encode()
        want = len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()
        assert codec.digests(text.encode()) == want
        assert codec.encode(text.encode()).tolist() == ids


def test_encoding_alone_keeps_no_decoded_text():
    codec = bpe_codec.FragmentCodec(bpe_codec.vocabulary_spec(), decoding=False)
    for text in ODD + made_up(200):
        assert codec.encode(text.encode()).tolist() == codec.tokenizer.encode(text, add_special_tokens=False).ids
    assert codec.known and not any(text for _, text in codec.known.values())


def test_benchmark_windows_equal_a_plain_search():
    for seed in range(300):
        *items, text = made_up(4, "ab c é", 25, seed)
        n, hit, found = decontaminate.Scanner([*zip("xyz", items)], 3).scan(text.encode())
        words, want, own = text.split(), set(), set()
        for name, item in zip("xyz", map(str.split, items)):
            size = min(3, len(item))
            for a in range(len(item) - size + 1 if item else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == item[a : a + size]:
                        want |= {*range(b, b + size)}
                        own.add(name)
        assert (n, hit.tolist(), found) == (len(words), sorted(want), own)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(5)
    for size in [*range(5, 60, 3), 150, 700]:
        for _ in range(20):
            own = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            apart = size * (100 - percent) // 100
            if apart:
                other = np.sort(own[rng.permutation(len(own))[apart:]])
                assert np.intersect1d(set_join.index_keys(own, percent), set_join.index_keys(other, percent)).size


def test_recurring_parts_of_stretches():
    parts = suffix_dedup.recurring_parts([(4, b"xxABCDEFyy"), (3, b"zABCDEFz"), (0, b"CDEFyy")], 6)
    covered = [{k for a, b in own for k in range(a, b)} for own in parts]
    assert covered == [{*range(2, 10)}, {*range(1, 7)}, {*range(6)}]


def test_words_are_split_at_white_space():
    texts = made_up(200)
    for text in texts:
        plain = re.findall("[^\x20\x09-\x0d]+", text)
        assert len(set_join.word_hashes(text.encode())) == len(plain)


def test_profiles_never_overstate_a_difference():
    rng = np.random.default_rng(7)
    for size in (1, 9, 70, 900, 5000):
        own = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.union1d(own[rng.random(len(own)) < 0.9], rng.integers(0, 1 << 63, size // 5, dtype=np.uint64))
        apart = len(np.setxor1d(own, other))
        assert set_join.least_difference(set_join.profile(own), set_join.profile(other)) <= apart
        stranger = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        if size >= 70:  # documents that share a passage only, however long they are
            assert set_join.least_difference(set_join.profile(own), set_join.profile(stranger)) * 180 > 2 * size * 20


def test_numbers_survive_their_planes():
    numbers = np.array([5, -3, 0, 1 << 40, -(1 << 62)])
    assert set_join.from_planes(set_join.planes(numbers)).tolist() == numbers.tolist()
