"""Groups of similar documents against a comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from barlake.llm import set_join


def plain_groups(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, x in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", x or "")
        n = min(words, len(w))
        sets[k] = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
    group = {k: k for k in texts}

    def top(k: int) -> int:
        while group[k] != k:
            k = group[k]
        return k

    for a, b in combinations(texts, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((top(a), top(b)))
            group[y] = x
    return {k: (len(sets[k]), top(k)) for k in texts}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, monkeypatch, words, percent):
    """Chains of edits, sets of few shingles, copies, and a passage that many documents share."""
    monkeypatch.setattr(set_join, "BUCKET_KEYS", 500)
    rng = random.Random(words)
    letters = [f"w{k}" for k in range(400)]
    passage, texts = rng.choices(letters, k=40), {}
    for _ in range(40):
        own = rng.choices(letters, k=rng.choice([3, 6, 12, 25, 60, 200]))
        if rng.random() < 0.5:
            own = own[:20] + passage + own[20:]
        for _ in range(rng.randrange(1, 6)):
            texts[len(texts) + 1] = " ".join(own)
            for _ in range(rng.randrange(1 + len(own) // 60)):
                own = list(own)
                own[rng.randrange(len(own))] = rng.choice(letters)
            if rng.random() < 0.3:
                own = own[: -rng.randrange(1, 1 + max(1, len(own) // 12))]
    texts |= {900: None, 901: " \n ", 902: "one", 903: "one", 904: texts[1] + "\t"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in set_join.similar_components(docs, words, percent).collect()}
    assert got == plain_groups(texts, words, percent)
