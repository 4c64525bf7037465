"""Packing, whitening and token alignment on small rows, against brute force and on odd rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortmine.llm import alignment, eigen, packing, whitening
from cohortmine.llm.incidence import Incidence, product

SCHEMA = "doc_id long, text string, offset string, length string"


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = "the river bank übergröße naïve 12,500 don't été 東京 🎉🎉 re-entry  ,,, \n\n antidisestablishment".split(" ")
    odd = [None, "", " ", "\n", "a", "a▁b", "x\0y", "<|endoftext|> <s> </s>", "aaaa" * 3000, " " * 50, "é", "ﬁ ½"]
    return odd + [" ".join(rng.choices(words, k=rng.randrange(1, 400))) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], rows[20], (None, "no id here", None, None)], SCHEMA).repartition(3)


def test_pieces_hold_every_token_once(docs, texts):
    encoder = Tokenizer.from_file(_tokenizer_file("byte_bpe_50k.json"))
    found = defaultdict(list)
    for row in packing.token_pieces(docs, capacity=100).where("doc_id != 20").collect():
        found[row.doc_id].append(row)
    for doc_id, own in found.items():
        own.sort(key=lambda r: r.piece)
        ids = [*encoder.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.length for r in own[1:]] == [100] * (len(own) - 1) and own[0].length <= 100
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
    assert len(found) == len(texts) - 1


@pytest.mark.parametrize("group_items,fan_in", [(10_000, 8), (12, 3), (1, 2)])
def test_sequences_are_gapless_and_few(docs, group_items, fan_in):
    pieces = packing.token_pieces(docs, capacity=256)
    packed = packing.pack_pieces(pieces, 256, group_items, fan_in)
    rows = packed.collect()
    assert Counter((r.doc_id, r.piece, bytes(r.ids)) for r in rows) == Counter((r.doc_id, r.piece, bytes(r.ids)) for r in pieces.collect())
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append(row)
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 256
    rooms: list[int] = []
    for length in sorted((r.length for r in rows), reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 256) - length)
    if group_items > len(rows):
        assert len(by_sequence) == len(rooms)
    else:
        assert len(rooms) <= len(by_sequence) <= 1.2 * len(rooms)
    joined = {r.sequence_id: r for r in packing.packed_sequences(packed).collect()}
    assert {k: bytes(r.ids) for k, r in joined.items()} == {k: b"".join(bytes(r.ids) for r in v) for k, v in by_sequence.items()}


def test_packing_of_odd_pieces(spark):
    none = spark.createDataFrame([], "length long, offset long")
    assert packing.pack_pieces(none).collect() == []
    assert packing.token_pieces(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = spark.createDataFrame([(None,), (0,), (0,), (1024,), (1024,)], "length int")
    assert packing.pack_pieces(rows).count() == 5
    with pytest.raises(Exception, match="longer than"):
        packing.pack_pieces(spark.createDataFrame([(1025,)], "length int"))


def test_checksums_of_pieces(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    encoder = Tokenizer.from_file(_tokenizer_file("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    for row in packing.document_packing(spark, data_dir).collect():
        ids = [*encoder.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        own = np.array(ids[row.start : row.start + row.length], "<u4")
        assert (len(own), zlib.crc32(own.tobytes())) == (row.length, row.ids_crc32)


@pytest.mark.parametrize("kind", ["random", "low rank", "equal", "pairs", "tight", "graded", "zero"])
@pytest.mark.parametrize("n", [1, 2, 5, 40])
def test_eigenpairs(kind, n):
    rng = np.random.default_rng(n)
    values = {
        "random": rng.random(n),
        "low rank": np.r_[rng.random(min(3, n)) + 1, np.zeros(max(0, n - 3))],
        "equal": np.ones(n),
        "pairs": np.repeat(rng.random(n), 2)[:n],
        "tight": 5 + 1e-12 * rng.random(n),
        "graded": 10.0 ** -np.arange(n),
        "zero": np.zeros(n),
    }[kind]
    turn, _ = np.linalg.qr(rng.standard_normal((n, n)))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigen.leading_eigenpairs(matrix, 16)
    expected = np.sort(values[values > 1e-10 * values.sum()])[::-1][:16]
    assert np.allclose(found, expected, rtol=0, atol=1e-10 * max(values.sum(), 1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10 * max(values.sum(), 1))
    for shift in (-1.0, 0.3, 0.7, 6.0):
        assert eigen.count_below(matrix, shift) == (values < shift).sum()


def test_whitening_matches_dense_algebra(spark):
    rng = np.random.default_rng(5)
    plain = rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20))
    vectors = [*plain, *[plain[0]] * 200]
    rows = [(i, [float(c) for c in v], "clash") for i, v in enumerate(vectors)]
    odd = [None, [None, *[0.0] * 19], [float("nan")] * 20, [float("inf")] * 20, [1e300] * 20, [0.5] * 3, []]
    table = spark.createDataFrame([*rows, *((1000 + i, v, None) for i, v in enumerate(odd))], "vec_id long, embedding array<double>, x string")
    grid = whitening.grid_vectors(table)
    model = whitening.fit_whitening(grid)
    found = {r.vec_id: r for r in whitening.apply_whitening(grid, model).collect()}
    assert set(found) == set(range(500))
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    expected = ((x - total / n) @ axes[:, ::-1][:, :16]) / np.sqrt(values[::-1][:16])
    assert np.allclose(np.abs([found[i].whitened for i in range(500)]), np.abs(expected), atol=1e-8)
    assert [int(found[i].deviation) for i in range(500)] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert (model.n, model.sums) == (n, total.tolist()) and model.identity_error < 1e-9
    assert np.allclose(model.variances / model.total, values[::-1][:16] / values.sum())


def test_whitening_of_huge_entries_is_exact(spark):
    x = [[1 << 61, 5], [3, 1 << 60], [-(1 << 61), 0]]
    table = spark.createDataFrame(list(enumerate(x)), "vec_id long, x array<long>")
    model = whitening.fit_whitening(table)
    assert model.sums == [3, (1 << 60) + 5]
    small = spark.createDataFrame([(0, [1 << 40, 5]), (1, [3, 1 << 39])], "vec_id long, x array<long>")
    found = whitening.apply_whitening(small, whitening.fit_whitening(small)).collect()
    assert {int(r.deviation) for r in found} == {((1 << 40) - 3) ** 2 + ((1 << 39) - 5) ** 2}


@pytest.mark.parametrize("vectors", [[], [[]], [[1.0, 2.0]] * 3])
def test_whitening_without_variance_gives_no_rows(spark, scratch, vectors):
    folder = f"{scratch}/flat-{len(vectors)}"
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    table.write.parquet(f"{folder}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, folder).collect() == []


def test_product_of_incidence_matrices():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 2, (30, 20)), rng.integers(0, 2, (20, 25))
    a[4] = b[3] = 0

    def sparse(matrix: np.ndarray) -> Incidence:
        return Incidence(np.concatenate([[0], np.cumsum(matrix.sum(axis=1))]), np.nonzero(matrix)[1], matrix.shape[1])

    for block in (1, 50, 1 << 20):
        out = np.zeros((30, 25), int)
        for rows, columns, values in product(sparse(a), sparse(b.T).transpose(), block):
            out[rows, columns] += values
        assert np.array_equal(out, a @ b)


def _brute_alignment(texts: list[str | None]):
    """Tokens, groups and links of every text, token by token."""
    first = Tokenizer.from_file(_tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=_tokenizer_file("piece_bpe_32k.model"))
    for text in texts:
        whole = f" {text or ''}".encode()
        a = first.encode(whole.decode(), add_special_tokens=False)
        # A character cut into several tokens has the same offsets in each, so bytes come from the vocabulary.
        a_bytes = [_plain_bytes(first.id_to_token(i)) for i in a.ids]
        b_ids = second.encode(text or "")
        b_bytes = [_piece_bytes(second, i) for i in b_ids]
        if not text or b"".join(b_bytes) != whole:
            yield [], [], [], []
            continue
        a_ends, b_ends = np.cumsum([len(t) for t in a_bytes]), np.cumsum([len(t) for t in b_bytes])
        links = [
            (i, j)
            for i, end, n in zip(a.ids, a_ends, map(len, a_bytes))
            for j in (b_ids[k] for k in np.flatnonzero((b_ends > end - n) & (b_ends - [len(t) for t in b_bytes] < end)))
        ]
        groups, start = [], 0
        for end in sorted(set(a_ends.tolist()) & set(b_ends.tolist())):
            sides = ([i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a.ids, a_ends), (b_ids, b_ends)))
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            start = end
        yield a.ids, b_ids, groups, links


def _plain_bytes(token: str) -> bytes:
    """Byte-level vocabularies write the 68 bytes without a visible character as code points from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return bytes(hidden[ord(c) - 256] if ord(c) >= 256 else ord(c) for c in token)


def _piece_bytes(model, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def test_alignment_matches_brute_force(spark, scratch, docs, texts):
    docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{scratch}/aligned/documents.parquet")
    expected = list(_brute_alignment(texts))
    counts = Counter(pair for *_, links in expected for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    found = {r.doc_id: r for r in alignment.document_alignment(spark, f"{scratch}/aligned").collect()}
    assert len(found) == len(texts)
    for doc_id, (a, b, groups, links) in enumerate(expected):
        row = found[doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
        assert row.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert row.n_best == sum(counts[p] == most[p[0]] for p in links)
        assert row.count_sum == sum(counts[p] for p in links)
        sides = [g.split("|") for g in groups]
        assert row.n_group_links == sum(len(x.split(",")) * len(y.split(",")) for x, y in sides)


def test_alignment_of_repeated_rows_and_empty_tables(spark, docs):
    rows = alignment.align_tokens(docs).collect()
    assert len(rows) == docs.count() and sum(r.doc_id == 20 for r in rows) == 3
    assert alignment.align_tokens(spark.createDataFrame([], SCHEMA)).collect() == []
