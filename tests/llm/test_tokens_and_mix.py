"""Round trips of token files, pieces and chats, and the budgets of the mix, on made-up rows."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelake.llm import chat, mixing, pieces, token_files

ODD = ["", None, "  ", "Hello  world, hello world", "é \U0001f600 x́", "<|endoftext|> a", "la " * 300, "\n\ttabs\n", "日本語 テスト", "a\x01b \x01 c"]


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def table(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def test_token_files_give_back_the_library_ids(spark, scratch_dir, vocabularies):
    path = f"{vocabularies}/word_bpe_49k.json"
    token_files.write(table(spark, ODD), f"{scratch_dir}/tokens", path, end_id=1)
    got = token_files.read(spark.read.parquet(f"{scratch_dir}/tokens")).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, ODD, strict=True):
        want = np.array([*token_files.load(path).encode(text or "", add_special_tokens=False).ids, 1], "<i4").tobytes()
        assert (row.start, row.n_tokens, crc32(row.ids)) == (start, len(want) // 4, crc32(want))
        start += row.n_tokens


def test_spans_and_documents_equal_the_whole_text(spark, scratch_dir, vocabularies, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 4000)
    # Made-up texts with passages that repeat, so that rules hold rules.
    texts = [("the river rose again in spring " * (i % 7) + f"line {i} ") * 3 for i in range(60)]
    token_files.write(table(spark, [*texts, None]), f"{scratch_dir}/spans", f"{vocabularies}/word_bpe_49k.json", end_id=1)
    files = spark.read.parquet(f"{scratch_dir}/spans")
    assert files.count() > 3
    whole = {r.doc_id: np.frombuffer(r.ids, "<i4").tolist() for r in token_files.read(files).collect()}
    every = [i for doc in sorted(whole) for i in whole[doc]]
    for begin, end in ((0, 1), (5, 900), (1200, 2500), (len(every) - 3, len(every) + 10)):
        parts = token_files.read_span(files, begin, end).orderBy("start").collect()
        assert [i for p in parts for i in p.ids] == every[begin:end] and parts[0].start == begin
    for doc in (0, 17, 60):
        assert [r.ids for r in token_files.read_document(files, doc).collect()] == [whole[doc]]


def test_no_pair_that_pays_for_a_rule_is_left():
    draw = np.random.default_rng(4)
    symbols = np.tile(draw.integers(0, 40, 600), 5)
    symbols = np.concatenate([symbols, draw.integers(0, 400, 4000), np.zeros(99, np.int64)])
    grammar = token_files.Grammar(400)
    short, _ = grammar.shorten(symbols.copy(), np.zeros(len(symbols), bool), None)
    pairs, counts = np.unique(np.stack([short[:-1], short[1:]]), axis=1, return_counts=True)
    assert counts[pairs[0] != pairs[1]].max() < token_files.MIN_PAIRS
    rules, lengths = grammar.parts()
    assert token_files.ids_between(short, rules, lengths, 400, 0, len(symbols)).tolist() == symbols.tolist()


def test_pieces_are_those_of_the_library(spark, vocabularies):
    import sentencepiece

    path = f"{vocabularies}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode(table(spark, ODD), path)
    for row in pieces.decode(encoded, path, text="back").collect():
        assert row.ids == library.encode(row.text or "") and row.back == (row.text or "")


def test_reply_tree_yields_its_best_branches(spark):
    # Made-up replies: two branches below one question; the second scores higher.
    nodes = [("t", 1, None, "user", "hi <|im_end|>", 0.0), ("t", 2, 1, "assistant", "low", 1.0), ("t", 3, 1, "assistant", "high", 5.0)]
    nodes += [("t", 4, 3, "user", None, 0.0), (None, 5, None, "user", "no tree", 0.0), ("c", 1, 2, "user", "circle", 0.0), ("c", 2, 1, "user", "circle", 0.0)]
    df = spark.createDataFrame(nodes, "tree string, node long, parent long, role string, text string, score double")
    read = lambda n: chat.format_trees(df, n).select("leaf", chat.read_turns(F.col("text")).alias("t"), chat.learned_text(F.col("text"), F.col("spans")).alias("l"))
    best = [(r.leaf, [tuple(t) for t in r.t], r.l) for r in read(1).collect()]
    assert best == [(4, [("user", "hi <|im_end|>"), ("assistant", "high"), ("user", "")], "high")]
    assert sorted(r.leaf for r in read(None).collect()) == [2, 4]


def test_roles_come_back_as_they_were(spark):
    # Made-up roles with line feeds, percent signs and a control string.
    roles = ["user", "two\nlines", "100%0A %", "<|im_end|>\n", None]
    turns = spark.createDataFrame([(1, i, r, "text") for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    row = chat.format_trees(chat.thread_turns(turns)).select(chat.read_turns(F.col("text")).alias("t")).first()
    assert [t.role for t in row.t] == [r or "" for r in roles]


def test_mix_reaches_targets_and_repeats_no_document_too_often(spark):
    sizes = [(i, ["a", "a", "a", "b", None][i % 5], i % 9) for i in range(3000)]
    df = spark.createDataFrame(sizes, "doc_id long, source string, n long")
    mix = lambda: mixing.mix(df, F.col("n"), F.lit(1.0))
    rows = mix().collect()
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in mix().collect()}
    total = sum(r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert abs(sum(targets.values()) - 1.5 * total) < 1
    for source, target in targets.items():
        mine = [r for r in rows if r.source == source]
        assert target <= 2 * mine[0].source_size and abs(sum(r.taken for r in mine) - target) <= 8
        assert all(r.taken <= 2 * r.size for r in mine)
