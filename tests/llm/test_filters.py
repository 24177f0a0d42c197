"""Quality rules, perplexity and near duplicates on small made-up tables, against direct computations."""

from __future__ import annotations

import base64
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
import zstandard

from tradelake.llm import compression_rules, perplexity, similarity_join

WORDS = ["alpha", "Beta", "gamma", "delta", "of", "the", "a", "and", "river", "stone", "light", "é"]


def texts(n, seed=1, low=0, high=60):
    r = random.Random(seed)
    return [" ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(r.randrange(low, high))) for _ in range(n)]


def docs(spark, rows):
    """Columns whose names clash with results must do no harm."""
    data = [(i, t, "en", "x") for i, t in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, size string")


def test_rules_count_like_a_plain_loop(spark):
    rows = ["", None, " \t\n", "one two", "a b c d e " * 9, "x #$ y\nsame line\nsame line\n\n", *texts(30)]
    got = {r.doc_id: r for r in compression_rules.apply_rules(docs(spark, rows)).collect()}
    for i, text in enumerate(rows):
        words = (text or "").split()
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_rules_reject_repetition_and_noise_only(spark):
    r = random.Random(3)
    noise = " ".join("".join(chr(r.randrange(33, 127)) for _ in range(40)) for _ in range(100))
    stutter = " ".join(f"{i % 7}word{i % 3}" for i in range(3000))
    prose = texts(1, low=400, high=401)[0]
    kept = compression_rules.keep_good(docs(spark, [prose, stutter, noise]))
    assert [x.doc_id for x in kept.collect()] == [0]
    assert kept.columns == ["doc_id", "text", "lang", "size"]


def is_kept(text):
    return compression_rules.compression(text, compression_rules.Rules(), zstandard.ZstdCompressor(level=3))[2]


@pytest.mark.parametrize("size", [200, 300, 500, 1000, 1500, 2047, 2048, 4000, 16000, 60000, 400000])
def test_rules_reject_base64_of_any_length(size):
    # Random bytes, made up for the test.
    assert not is_kept(base64.encodebytes(random.Random(size).randbytes(size)).decode()[:size])


def test_rules_judge_the_end_of_a_text():
    r = random.Random(5)
    prose = texts(1, low=400, high=401)[0][:2048].ljust(2048, "x")
    # Made-up noise.
    noise = "".join(chr(r.randrange(33, 127)) for _ in range(1990))
    assert is_kept(prose) and is_kept(prose + prose[::-1][:1990])
    assert not is_kept(prose + noise) and not is_kept(noise + prose)


def test_perplexity_tells_symbols_from_prose(spark):
    rows = [*texts(40, low=100, high=200), "%%% ||| $$$ " * 60, "", None]
    table = docs(spark, rows)
    trusted = table.where("doc_id < 30").select("doc_id")
    got = {r.doc_id: r for r in perplexity.classify(table, trusted).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(40)) and not got[40].kept
    assert got[41].perplexity is None and got[41].kept and got[42].kept


def test_perplexity_judges_languages_with_short_trusted_texts_only(spark):
    table = docs(spark, [*texts(60, low=20, high=50), "%%% ||| $$$ " * 60])
    got = {r.doc_id: r for r in perplexity.classify(table, table.where("doc_id < 50").select("doc_id")).collect()}
    assert max(got[i].chars for i in range(50)) < 500
    assert all(got[i].kept for i in range(60)) and not got[60].kept


def test_trigrams_are_counted_in_little_memory():
    rows = pa.RecordBatch.from_pydict({"text": texts(8000, low=40, high=50)})
    assert rows.nbytes > 2 << 20
    tracemalloc.start()
    found, times = perplexity.count_trigrams(rows, "text")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert times.sum() == sum(map(len, rows.column("text").to_pylist()))
    assert peak - found.nbytes - times.nbytes < 45 << 20


def test_perplexity_without_trusted_text_keeps_all(spark):
    table = docs(spark, texts(5))
    assert all(r.kept for r in perplexity.classify(table, table.where("false").select("doc_id")).collect())


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_all_pairs(spark, seed):
    r = random.Random(seed)
    base = texts(12, seed, 20, 90)
    rows = ["", None, "two words", "Two  words", *base]
    for _ in range(70):
        words = r.choice(base).split()
        for _ in range(r.randrange(4)):
            words[r.randrange(len(words))] = f"new{r.randrange(5)}"
        rows.append(" ".join(words))
    # Four openings before bodies that differ in two words: the first and last body are linked only through the second.
    for k in range(4):
        for one, two in (("r", "x"), ("q", "x"), ("q", "y")):
            body = [f"c{i}" for i in range(66)]
            body[20], body[45] = one, two
            rows.append(" ".join([f"o{k}w{i}" for i in range(20)] + body))
    sets = [shingles(t) for t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 5 * len(a & b) >= 4 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in similarity_join.link_near_duplicates(docs(spark, rows)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_empty_tables_give_empty_results(spark):
    none = docs(spark, ["x"]).where("doc_id < 0")
    assert compression_rules.apply_rules(none).count() == 0
    assert similarity_join.link_near_duplicates(none).count() == 0
    assert perplexity.classify(none, none.select("doc_id")).count() == 0
