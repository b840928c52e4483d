"""Removal of repeated strings against a plain count of all strings."""

import hashlib
import random
from collections import Counter

import pytest

from barlake.llm import suffix_dedup


def plain_removal(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    data = {k: (x or "").encode() for k, x in texts.items()}
    seen = Counter(x[i : i + length] for x in data.values() for i in range(len(x) - length + 1))
    out = {}
    for k, x in data.items():
        gone = [False] * len(x)
        for i in range(len(x) - length + 1):
            if seen[x[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        left = bytes(b for b, g in zip(x, gone) if not g)
        out[k] = (len(x), sum(gone), runs, hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize("most", [1000, 2])
def test_repeats_equal_a_plain_count(spark, monkeypatch, most):
    """A passage amid different surroundings, cut copies, copies and runs; also with all groups counted as large."""
    monkeypatch.setattr(suffix_dedup, "MOST_STRETCHES", most)
    rng = random.Random(4)

    def prose(n: int) -> str:
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    passage, other = prose(420), prose(260)
    texts = {k: prose(rng.randrange(400)) + passage[rng.randrange(60) :] + prose(rng.randrange(300)) for k in range(30)}
    texts |= {k: prose(90) + other[rng.randrange(40) : 260 - rng.randrange(40)] + prose(90) for k in range(30, 60)}
    texts |= {60: texts[3], 61: texts[3], 62: None, 63: "", 64: "x" * 900, 65: prose(199), 66: passage[:200], 67: "xy" * 300}
    got = suffix_dedup.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain_removal(texts, 200)


def test_strings_whose_longer_side_is_not_found_again_are_left_out(spark, tmp_path):
    """Many near copies of a passage, each changed in one place: only strings beside the change can recur."""
    rng = random.Random(5)
    passage = bytes(rng.choice(b"abcdefgh ") for _ in range(360))
    changed = {1: [100], 2: [250], 3: [], 4: [100, 250]}  # the anchor is at 160
    rows = []
    for doc, places in changed.items():
        data = bytearray(passage)
        for at in places:
            data[at] = ord("A") + doc
        rows.append((7, doc, 0, 160, bytes(data)))
    rows.append((7, 5, 0, 160, bytes(rng.choice(b"ijklmnop") for _ in range(360))))
    stretches = spark.createDataFrame(rows, "anchor long, doc_id long, at long, inner int, data binary")
    found = suffix_dedup._with_found_sides(stretches, 200, str(tmp_path / "sides"))
    # a change before the anchor leaves strings with less than half before it, and one behind it the others
    assert {r.doc_id: (r.least, r.most) for r in found.collect()} == {1: (0, 83), 2: (84, 160), 3: (0, 160)}
