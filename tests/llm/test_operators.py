"""Text operators on small made-up tables, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from gondola.llm import bpe, exact_dedup, fingerprints, line_dedup, minhash, packing, passages, pretokens, quality, toxicity, warc

SCHEMA = "doc_id long, text string, keeper string, n_docs int"
WORDS = [f"w{i}x" for i in range(900)]


def words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, a shared passage and line, odd rows, and columns with clashing names."""
    base, passage, line = words(1, 200), words(2, 60), "  A line that many of these made-up documents share  "
    rows = [(1, base), (2, base), (3, base + " one more"), (4, None), (5, ""), (6, "short"), (7, " \n\t"), (None, base), (None, None)]
    rows += [(10 + i, f"{words(20 + i, 80)} {passage}\n{line}\n{words(40 + i, 80)}") for i in range(6)]
    rows += [(30, words(50, 30_000)), (30, words(50, 30_000))]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_exact_duplicates(docs, empty):
    out = by_id(exact_dedup.exact_duplicates(docs).where("doc_id is not null"))
    assert [(out[i]["keep_id"], out[i]["group_size"], out[i]["kept"]) for i in (1, 2, 3)] == [(2, 3, False), (2, 3, True), (3, 1, True)]
    assert (out[4]["keep_id"], out[5]["kept"], out[5]["group_size"]) == (5, True, 3)
    assert exact_dedup.exact_duplicates(docs).count() == docs.count()
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_filters_merge_without_loss():
    prints = [np.random.default_rng(i).integers(0, 500, 300).astype(np.uint64) * np.uint64(1 << 48) for i in range(3)]
    of = lambda p: exact_dedup.QuotientFilter.of(p, np.ones(len(p), np.int64), 59)
    keys, counts = exact_dedup.QuotientFilter.merged([of(p) for p in prints], 59).items()
    want = np.unique(np.concatenate(prints), return_counts=True)
    assert (keys == want[0]).all() and (counts == want[1]).all()


def test_repeated_lines(docs, empty):
    out = by_id(line_dedup.drop_repeated_lines(docs))
    assert [out[10 + i]["n_dropped"] for i in range(6)] == [1, 1, 1, 1, 1, 0]
    assert "many of these" not in out[10]["text"] and out[10]["text"].count("\n") == 1
    assert (out[4]["n_lines"], out[4]["text"], out[7]["n_lines"]) == (1, "", 2)
    assert out[10]["keeper"] == "x"
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_near_duplicates(docs, empty):
    out = by_id(minhash.near_duplicates(docs))
    assert [out[i]["component_id"] for i in (1, 2, 3, 4, 5, 6, 7)] == [1, 1, 1, 4, 5, 6, 7]
    assert [out[i]["n_shingles"] for i in (4, 6, 7)] == [0, 1, 0]
    assert all(out[10 + i]["kept"] for i in range(6)) and out[None]["kept"]
    assert minhash.drop_near_duplicates(docs).columns == docs.columns
    assert minhash.near_duplicates(empty).count() == 0


def test_chained_near_duplicates_are_one_component(spark):
    """Each made-up text is close to the next only; the least one is far from the last."""
    long = words(3, 400).split()
    rows = [(i, " ".join(long[20 * i : 20 * i + 200])) for i in range(8)]
    out = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in out.collect()} == {0}


def test_repeated_passages(docs, empty):
    out = by_id(passages.drop_repeated_passages(docs))
    whole = by_id(docs)
    inner = " ".join(words(2, 60).split()[15:45])
    assert inner in out[10]["text"] and not any(inner in out[10 + i]["text"] for i in range(1, 6))
    assert all(out[10 + i]["text"].startswith(words(20 + i, 60)) for i in range(6))
    assert out[30]["text"] == whole[30]["text"] and out[6]["text"] == "short" and out[None]["text"] in (words(1, 200), "")
    assert passages.drop_repeated_passages(docs).columns == docs.columns
    assert passages.drop_repeated_passages(empty).count() == 0


def test_every_passage_of_fifty_words_is_cut(spark):
    """Each made-up passage stands in two documents, between words of their own."""
    shared = [words(1000 + i, 50) for i in range(1000)]
    rows = [(2 * i + j, f"{words(5000 + 2 * i + j, 30)} {p} {words(9000 + 2 * i + j, 30)}") for i, p in enumerate(shared) for j in (0, 1)]
    out = by_id(passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    inner = [" ".join(p.split()[15:30]) for p in shared]
    assert all(part in out[2 * i]["text"] for i, part in enumerate(inner))
    assert not [i for i, part in enumerate(inner) if part in out[2 * i + 1]["text"]]


def test_passages_repeated_within_a_document_are_cut(spark):
    """Made-up texts: a passage three times in one document and twice in a later one, and one phrase over and over."""
    passage, phrase = words(1, 60), words(2, 10)
    often = " ".join(f"{words(10 + i, 40)} {passage}" for i in range(3))
    rows = [(1, often), (1, often), (2, f"{passage} {words(20, 40)} {passage}"), (3, " ".join([phrase] * 30)), (4, words(30, 300))]
    out = by_id(passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    inner = " ".join(passage.split()[15:40])
    assert out[1]["text"].startswith(f"{words(10, 40)} {passage}") and out[1]["text"].count(inner) == 1
    assert all(words(10 + i, 40) in out[1]["text"] for i in range(3))
    assert inner not in out[2]["text"] and words(20, 40) in out[2]["text"]
    assert out[3]["text"].startswith(f"{phrase} {phrase}") and out[3]["text"].count(phrase) < 10
    assert out[4]["text"] == words(30, 300)


def test_fingerprints(docs, empty):
    rows = fingerprints.compare_with_edits(docs).collect()
    out = {r["doc_id"]: r for r in rows}
    assert len(rows) == docs.where("doc_id is not null").count()
    assert out[1]["fingerprint"] == out[2]["fingerprint"] and out[1]["near_next"] == 1.0 and out[2]["near_next"] > 0.9
    text, after = by_id(docs)[10]["text"], by_id(docs)[11]["text"]
    edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
    assert out[10]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert out[10]["near_edited"] > 0.4 and out[4]["fingerprint"] == ""
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_equal_substrings_share_phrases_at_any_offset():
    a, b = fingerprints.fingerprints(pa.array([words(1, 500), "some words before " + words(1, 500)]))
    assert fingerprints.likeness(a, b) > 0.9


def test_encoding_equals_the_library_and_decodes_back(docs, empty):
    import tiktoken

    tokeniser = bpe.ByteBpe()
    library = tiktoken.Encoding("test", pat_str=pretokens.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokeniser.tokens)}, special_tokens={})
    odd = ["it's 'd5 ''s  x", "　a \n\n b", "naïve 漢字 \U0001f600!", "a" * 3000, " " * 50, "<|endoftext|>"]
    frame = docs.select("text").union(docs.sparkSession.createDataFrame([(t,) for t in odd], "text string"))
    for text, ids, raw in frame.select("text", tokeniser.encode("text").alias("ids")).withColumn("raw", tokeniser.decode("ids")).collect():
        assert ids == library.encode_ordinary(text or "") and bytes(raw).decode() == (text or "")
    assert empty.select(tokeniser.encode("text")).count() == 0


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    rows = packing.pack_pieces(packing.token_pieces(docs.where("doc_id is not null").distinct())).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
    pieces = sorted((r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in rows if r["doc_id"] == 30)
    want = [*library.encode(words(50, 30_000)).ids, 0]
    assert b"".join(p[3] for p in pieces) == b"".join(i.to_bytes(4, "little") for i in want)
    assert all(p[2] == 2048 for p in pieces[1:])
    assert packing.pack_pieces(packing.token_pieces(empty)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = "<p>café\r\n\r\nWARC/1.1\r\n</p>"
    rows = [(3, "http://a.example/\r\nx", html), (1, None, html), (2, "http://b.example/", None), (5, "u", ""), (9, "u", "y" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, warc.resolve_revisits(pages), str(tmp_path / "archives"))
    out = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert {i: (r["record_type"], r["refers_to"], r["payload_bytes"]) for i, r in out.items()} == {
        1: ("response", None, len(html.encode())), 3: ("revisit", 1, len(html.encode())),
        2: ("response", None, 0), 5: ("revisit", 2, 0), 9: ("response", None, 300_000),
    }
    assert out[3]["payload_digest"] == out[1]["payload_digest"] and out[3]["url"] == "http://a.example/x"


def labelled(spark, n: int):
    """Made-up texts; every third holds an invented insult, every fifth is one word repeated."""
    rows = []
    for i in range(n):
        text = words(i, 60) if i % 5 else "same " * 60
        rows.append((i, text + (" vile grobbler" if i % 3 == 0 else ""), int(i % 3 == 0), int(i % 5 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxicity_finds_unseen_misspellings(spark, docs, empty):
    known = labelled(spark, 400)
    scored = toxicity.score_toxicity(known.select("doc_id", "text"), known).join(known, "doc_id").where("held_out")
    assert scored.where("predicted = toxic").count() >= 0.95 * scored.count()
    odd = spark.createDataFrame([(1000, words(7, 50) + " grobblerz grobblers"), (1001, None), (1002, "")], "doc_id long, text string")
    out = by_id(toxicity.score_toxicity(known.select("doc_id", "text").union(odd), known))
    assert out[1000]["score"] > 0.7 and out[1001]["score"] == out[1002]["score"] < 0.7
    assert toxicity.score_toxicity(docs, known.limit(0)).where("score between 0 and 1").count() == docs.count()
    assert toxicity.score_toxicity(empty, known).count() == 0


def test_quality(spark, docs, empty):
    known = labelled(spark, 400)
    scored = quality.score_quality(known.select("doc_id", "text"), known).join(known, "doc_id").where("held_out")
    assert scored.where("predicted = quality").count() >= 0.95 * scored.count()
    assert quality.score_quality(docs, known.limit(0)).where("score = 0.5").count() == docs.count()
    assert quality.score_quality(empty, known).count() == 0
    assert quality.isotonic(np.array([2, 2, 2]), np.array([0, 2, 1])).tolist() == [0, 0.75, 0.75]
