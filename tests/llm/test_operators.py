"""Operators on small made-up tables with nulls, empty texts, repeated rows and clashing columns."""

import os
import random

import pytest

from barlake.llm import (
    bpe_codec,
    decontaminate,
    language,
    line_templates,
    neighbours,
    quality,
    set_join,
    suffix_dedup,
    token_counts,
    toxicity,
)

LINE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
LONG = " ".join(f"w{k}" for k in range(300))
ROWS = [
    (1, LONG, "en", "a"),
    (2, LONG + " end", "en", "a"),
    (3, None, None, None),
    (4, "", "en", "b"),
    (5, f"first\n{LINE}", "de", "b"),
    (6, f"{LINE}\nsecond", "de", "b"),
    (7, "!!! 12", None, "a"),
]
SCHEMA = "doc_id long, text string, lang string, source string, score double, component string, first long, key string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 0.5, "x", 9, "k") for r in ROWS], SCHEMA)


def operators(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    benchmark = spark.createDataFrame([(1, LINE), (2, None), (None, "")], "item_id long, text string")
    toxic = toxicity.fit([(k % 2, f"some plain words {'vile' if k % 2 else 'kind'} {k}") for k in range(60)])
    pages = [(k % 2, "good text here" if k % 2 else "### $$$", "a", "en") for k in range(60)] + [(None, None, None, None)]
    langs = language.fit([("en", "the and with that"), ("de", "und der die nicht"), ("fr", "les des une est")] * 5)
    return {
        "counts": lambda d: token_counts.count_tokens(d, model),
        "codec": lambda d: bpe_codec.codec_digests(d, bpe_codec.vocabulary_spec()),
        "benchmark": lambda d: decontaminate.find_benchmark_words(d, benchmark, cut=True),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxic),
        "quality": lambda d: quality.score_quality(d, quality.fit(pages)),
        "language": lambda d: language.identify_languages(d, langs),
        "lines": line_templates.drop_recurring_lines,
        "sets": set_join.similar_components,
        "repeats": suffix_dedup.remove_repeats,
    }


def test_every_operator_keeps_every_row(spark, docs):
    for name, operator in operators(spark).items():
        found = {r.doc_id: r for r in operator(docs).collect()}
        assert sorted(found) == [r[0] for r in ROWS], name
        assert operator(docs.limit(0)).count() == 0, name
        if name == "benchmark":
            assert (len(found[5].hit), found[5].items, found[5].text) == (14, ["1"], "first\n")
            assert not found[1].hit and found[3].text is None
        if name == "language":
            assert [found[k].lang_pred for k in (3, 4, 7)] == ["und"] * 3
        if name == "lines":
            assert (found[5].text, found[6].text, found[3].text) == (f"first\n{LINE}", "second", None)
        if name == "sets":
            assert [found[k].component_id for k in range(1, 8)] == [1, 1, 3, 4, 5, 5, 7]
        if name == "repeats":
            assert found[1].n_removed == len(LONG) and found[2].n_removed == len(LONG) and found[5].n_removed == 0


def test_copies_lose_their_short_lines_too(spark):
    # made-up documents: copies, one with a word changed and one with other neighbours, chance repeats, single lines
    texts = [f"Hello.\n\n{LINE}\nThe end.\nBye 12", f"Hello.\n{LINE}\nThe end.\nBye 12", f"Hello.\n{LINE} x\nThe end.\nBye 13",
             f"Hello.\n{LINE.replace('nine', 'nein')}", "Hello.\nOther", "Bye 12", "Bye 12", "Bye 13"]
    found = line_templates.drop_recurring_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    left = [r.text for r in found.orderBy("doc_id").collect()]
    assert left == [texts[0], "", texts[2], "", "Hello.\nOther", "Bye 12", "", "Bye 13"]


def test_crowded_anchors_are_counted_not_collected(spark, monkeypatch):
    # made-up documents: one passage amid surroundings that differ, some of them shared by two documents
    rng = random.Random(4)
    letters = "abcdefgh ijklmnop"
    passage, *around = ("".join(rng.choices(letters, k=300)) for _ in range(60))
    rows = [(k, around[k] + passage + around[58 - k // 2][: 40 + k]) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted(suffix_dedup.remove_repeats(docs).collect())
    sizes = []
    monkeypatch.setattr(suffix_dedup, "MOST_STRETCHES", 5)
    plain = suffix_dedup.find_parts

    def watched(stretch_texts, length):
        sizes.extend(r["count"] for r in stretch_texts.groupBy("anchor").count().collect())
        return plain(stretch_texts, length)

    monkeypatch.setattr(suffix_dedup, "find_parts", watched)
    assert sorted(suffix_dedup.remove_repeats(docs).collect()) == want
    assert max(sizes, default=0) <= 5 and all(r.n_removed >= 300 for r in want)


def test_quality_is_learned_from_whole_texts(spark):
    # made-up pages that differ behind their first 30,000 characters only
    ends = ["### $$$ " * 2000, "a fine end " * 4000]
    rows = [(k, "the same words " * 2000 + ends[k % 2], "a", "en") for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(80)], "doc_id long, quality int")
    model = quality.fit_features(quality.sample(docs, labels))
    (bad, bad_text, bad_length), (good, good_text, good_length) = (model.score(*r[1:]) for r in rows[:2])
    assert bad < 0.5 < good and bad_text < 0.5 < good_text and bad_length < 0.5 < good_length


def test_toxicity_reads_words_of_any_length():
    # made-up texts in a script without spaces; the marking passage stands far behind the start
    rng = random.Random(2)

    def text(k, end=""):
        return "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(200)) + end

    vile = "".join(chr(0x5E00 + k) for k in range(60))
    samples = [(k % 2, text(k) + " " + (vile if k % 2 else "")) for k in range(120)]
    model = toxicity.fit(samples)
    assert model.score(text(0, vile)) > model.score(text(0)) + 0.3
    word = text(0).encode()
    assert all(any(word[k : k + 100] in w for w in toxicity.windows(word.decode())) for k in range(len(word) - 99))


def test_neighbours_are_exact_on_few_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.1]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id = 0"), 2).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in sorted(found, key=lambda r: r["rank"])] == [(0, 1, 1), (0, 2, 3)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
