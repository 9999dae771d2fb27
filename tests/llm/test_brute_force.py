"""Corpus jobs over whole tables, against plain Python versions that compare everything with everything."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from gondola.llm import alignment, bpe, fingerprints, jobs, line_dedup, packing, passages, pretokens, simhash
from gondola.llm.tables import read_table

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, folder, "documents").collect()}


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(UPPER_TO_LOWER))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reachable(ids: list[int], near: np.ndarray) -> dict[int, int]:
    """The least id that each can reach over a matrix of links."""
    label = np.array(ids)
    while True:
        least = np.minimum(label, np.where(near, label, label.max()).min(axis=1))
        if (least == label).all():
            return dict(zip(ids, label.tolist()))
        label = least


def by_id(frame, key: str = "doc_id") -> dict:
    return {r[key]: r for r in frame.collect()}


def test_archives(spark, folder):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in read_table(spark, folder, "pages").collect()}
    first = {p: i for i, p in sorted(pages.items(), reverse=True)}
    out = by_id(jobs.archive_pages(spark, folder), "page_id")
    assert out.keys() == pages.keys()
    for i, payload in pages.items():
        r, original = out[i], first[payload]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected = ("response", None) if original == i else ("revisit", original)
        assert (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) == (len(payload), digest, *expected)


def test_exact_duplicates(spark, folder, texts):
    same = defaultdict(list)
    for i, text in texts.items():
        same[text].append(i)
    out = by_id(jobs.exact_duplicates(spark, folder))
    for i, text in texts.items():
        group = same[text]
        assert tuple(out[i])[1:] == (max(group), len(group), i == max(group), sha(text))


def test_repeated_lines(spark, folder, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER_TO_LOWER)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    out = by_id(jobs.drop_repeated_lines(spark, folder))
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert tuple(out[i]) == (i, len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_near_duplicates(spark, folder, texts):
    def shingles(text: str) -> set:
        w = words(text)
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    ids, sets = list(texts), [shingles(t) for t in texts.values()]
    near = np.zeros((len(ids), len(ids)), bool)
    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            holders[x].append(i)
    both = Counter((a, b) for held in holders.values() for a in held for b in held)
    for (a, b), n in both.items():
        near[a, b] = 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)
    component = reachable(ids, near)
    out = by_id(jobs.near_duplicates(spark, folder))
    for i, s in zip(ids, sets):
        assert tuple(out[i]) == (i, len(s), component[i], component[i] == i)


def test_fingerprints_depend_on_their_text_alone(spark, folder, texts):
    out = by_id(jobs.fingerprint_documents(spark, folder))
    ids = sorted(texts)
    seen = {}
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        quarter = len(texts[i]) // 4
        edited = texts[i][: len(texts[i]) - quarter] + texts[after][:quarter]
        assert (out[i]["n_chars"], out[i]["edited_sha256"]) == (len(texts[i]), sha(edited))
        for text, written in ((texts[i], out[i]["fingerprint"]), (edited, out[i]["edited_fingerprint"])):
            assert seen.setdefault(text, written) == written
    alone = {t: fingerprints.written(fingerprints.fingerprints(pa.array([t]))[0]) for t in list(seen)[:200]}
    assert all(seen[t] == written for t, written in alone.items())


def test_similar_fingerprints(spark, folder, texts):
    def fingerprint(text: str) -> int:
        w = words(text)
        runs = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    ids, prints = list(texts), np.array([fingerprint(t) for t in texts.values()], np.uint64)
    component = reachable(ids, np.bitwise_count(prints[:, None] ^ prints) <= 2)
    out = by_id(jobs.similar_fingerprints(spark, folder))
    assert {i: tuple(r)[1:] for i, r in out.items()} == {i: (f"{p:016x}", component[i]) for i, p in zip(ids, prints.tolist())}


def test_close_points_of_any_tree():
    """Random points, and one crowded ball of points: shards and their search find the links that comparing all pairs does."""
    draw = np.random.default_rng(5)
    flip = lambda points: points ^ (np.uint64(1) << draw.integers(0, 64, len(points), dtype=np.uint64))
    points = draw.integers(0, 2**64, 3000, dtype=np.uint64)
    ball = flip(flip(flip(np.full(1500, 12345, np.uint64))))
    points = np.unique(np.concatenate([points, flip(points[:1000]), flip(flip(points[:500])), flip(flip(flip(points[500:900]))), ball]))
    draw.shuffle(points)
    linked = np.eye(len(points), dtype=bool)
    for _, homes, guests in simhash.shards(simhash.build_tree(points, 200, 2), points, 2):
        for a, b in simhash.close_links(points, homes, guests, 2):
            linked[a, b] = linked[b, a] = True
    ids = list(range(len(points)))
    assert reachable(ids, linked) == reachable(ids, np.bitwise_count(points[:, None] ^ points) <= 2)


def test_aligned_tokenisers(spark, folder, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    place = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(place, packing.TOKENIZER), encoding="utf-8") as f:
        bytes_a = alignment.byte_level_tokens(f.read())
    library = Tokenizer.from_file(os.path.join(place, packing.TOKENIZER))
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(place, alignment.PIECE_MODEL))
    size_a = np.diff(bytes_a.offsets)
    size_b = [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in range(len(pieces))]
    groups, links = {}, {}
    for i, text in texts.items():
        a, b = (library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text and "▁" not in text else ([], [])
        ends_a, ends_b = np.cumsum([size_a[x] for x in a]).tolist(), np.cumsum([size_b[x] for x in b]).tolist()
        cuts = sorted({*ends_a} & {*ends_b})
        parts = [[[x for x, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))] for start, end in zip([0, *cuts], cuts)] if len(text) < 3000 else None
        groups[i] = (len(a), len(b), len(cuts), parts)
        links[i] = Counter((x, y) for p in parts or [] for x in p[0] for y in p[1])
    out = by_id(jobs.align_tokenisers(spark, folder))
    for i, (n_a, n_b, n_groups, parts) in groups.items():
        assert (out[i]["n_a"], out[i]["n_b"], out[i]["n_groups"]) == (n_a, n_b, n_groups)
        if parts is not None:
            written = ";".join("|".join(",".join(map(str, side)) for side in p) for p in parts)
            assert out[i]["groups_sha256"] == (sha(written) if parts else "") and out[i]["n_links"] == links[i].total()
    pairs = {r["doc_id"]: r["pairs"] for r in alignment.align_tokens(read_table(spark, folder, "documents")).collect()}
    assert all({(p["a"], p["b"]): p["links"] for p in pairs[i]} == links[i] for i in links if groups[i][3] is not None)
    count = Counter((p["a"], p["b"]) for held in pairs.values() for p in held)
    most = {a: n for (a, _), n in sorted(count.items(), key=lambda x: x[1])}
    for i, held in pairs.items():
        counts = [(p["links"], count[p["a"], p["b"]], most[p["a"]]) for p in held]
        assert out[i]["n_best"] == sum(n for n, c, m in counts if c == m) and out[i]["count_sum"] == sum(n * c for n, c, _ in counts)


def test_clusters(spark, folder):
    rows = {
        r["vec_id"]: [math.floor(64 * x) for x in r["embedding"]]
        for r in read_table(spark, folder, "embeddings").collect()
        if r["embedding"] and len(r["embedding"]) == 64 and all(x is not None and math.isfinite(x) for x in r["embedding"])
    }
    ids, vectors = list(rows), np.array(list(rows.values()))
    centroids = np.array([rows[i] for i in sorted(ids, key=lambda i: sha(f"1:{i}"))[:16]])
    for last in (False, False, False, True):
        apart = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster, distance = apart.argmin(axis=1), apart.min(axis=1)
        if not last:
            centroids = np.array([vectors[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any() else c for k, c in enumerate(centroids)])
    out = by_id(jobs.cluster_embeddings(spark, folder), "vec_id")
    assert out.keys() == rows.keys()
    for i, k, d in zip(ids, cluster.tolist(), distance.tolist()):
        assert tuple(out[i]) == (i, k, d, distance[cluster == k].sum(), distance.sum(), sha(",".join(map(str, centroids[k]))))


def test_packing_encodes_as_the_library(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    library.encode_special_tokens = True
    found = defaultdict(dict)
    for r in packing.token_pieces(read_table(spark, folder, "documents")).collect():
        found[r["doc_id"]][r["piece"]] = bytes(r["ids"])
    for i, text in texts.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(found[i][k] for k in range(len(found[i]))) == ids


def test_words_with_equal_polynomial_hashes_keep_their_ids(spark):
    """The Thue-Morse sequence and its complement have the same polynomial hash modulo a power of two."""
    import tiktoken

    tokeniser = bpe.ByteBpe()
    library = tiktoken.Encoding("test", pat_str=pretokens.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokeniser.tokens)}, special_tokens={})
    sequence = [bin(i).count("1") % 2 for i in range(1024)]
    frame = spark.createDataFrame([(" ".join("".join(ab[x] for x in sequence) for ab in ("ab", "ba")),)], "text string")
    text, ids = frame.select("text", tokeniser.encode("text").alias("ids")).first()
    assert ids == library.encode_ordinary(text)


def test_columns_with_clashing_names_pass_through(spark):
    """Made-up documents whose columns are named like those that the operators work with."""
    passage = " ".join(f"shared{i}" for i in range(70))
    line = "a made-up line that stands in every one of these documents"
    rows = [(i, f"own{i} words\n{line}\n{passage}", 77, 78, 79, 80, "x", "y") for i in range(6)]
    names = ["_id", "_kept", "n_lines", "n_dropped", "_row", "a.b"]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    for out in (line_dedup.without_repeated_lines(docs), passages.drop_repeated_passages(docs)):
        assert out.columns == docs.columns
        assert {tuple(r)[2:] for r in out.collect()} == {(77, 78, 79, 80, "x", "y")}
        assert out.select(F.min(F.length("text"))).first()[0] < len(rows[0][1])


def test_pipeline(spark, folder, texts):
    docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.columns == docs.columns and 0 < after.count() <= docs.count(), name
        docs = after
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in pieces} == {r["doc_id"] for r in docs.select("doc_id").collect()}
    used = Counter()
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used[r["sequence_id"]]
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= 2048
