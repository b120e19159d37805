"""Vector codes, token counts and tokenizer alignment against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from credence.llm import alignment, byte_bpe, token_counts, vector_codes


def tokenizer(plain: bool) -> Tokenizer:
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = plain
    return found


# ------------------------------------------------------------------ vector codes


def plain_codes(vectors: list[list[float]], parts: int, entries: int, rounds: int):
    """Codebooks, codes and errors with every entry compared with every part."""
    whole = np.floor(np.array(vectors) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        apart = ((whole[:, :, None] - books) ** 2).sum(axis=-1)
        codes = apart.argmin(axis=2)
        for part in range(parts if left else 0):
            for entry in range(books.shape[1]):
                if (rows := codes[:, part] == entry).any():
                    books[part, entry] = whole[rows, part].sum(axis=0) // rows.sum()
    return books, codes, apart.min(axis=2).sum(axis=1)


@pytest.mark.parametrize("size", [5, 700])
def test_codes_equal_a_full_search(spark, size):
    """A third of the vectors is one vector, some lie in tight groups; vectors with gaps take no part."""
    noise = np.random.default_rng(3)
    vectors = (noise.normal(size=(20, 24))[noise.integers(0, 20, size)] + noise.normal(0, 0.02, (size, 24))).round(4)
    vectors[size // 3 : 2 * size // 3] = vectors[0]
    rows = [(i, vector.tolist(), "ab"[i % 2] if i % 3 else None, 7) for i, vector in enumerate(vectors)]
    odd = [(-1, None, "a", 7), (-2, [math.nan] * 24, "a", 7), (-3, [math.inf] * 24, "a", 7), (-4, [None] * 24, "b", 7)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label string, code int")
    coded = vector_codes.compress(table.repartition(5), parts=4, entries=16)
    books, codes, errors = plain_codes(vectors.tolist(), 4, 16, 6)
    assert np.array_equal(coded.codebooks, books)
    assert coded.digest() == hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    found = {row.vec_id: row for row in vector_codes.with_group_error(coded.rows, "label").collect()}
    assert sorted(found) == list(range(size))
    of_label = Counter()
    for (_, _, label, _), error in zip(rows, errors, strict=True):
        of_label[label] += int(error)
    for i, row in found.items():
        assert (list(row.code), row.error, row.group_error) == (codes[i].tolist(), errors[i], of_label[row.label])
        apart = vector_codes.restored(row.code, coded.codebooks) - np.floor(vectors[i] * 4096) / 4096
        assert math.isclose((apart**2).sum() * 4096**2, row.error, abs_tol=1e-3)


def test_no_possible_entry_is_ruled_out_by_its_cell():
    noise = np.random.default_rng(4)
    book = vector_codes.PartCodebook(noise.integers(-900, 900, (30, 2)))
    parts = noise.integers(-1200, 1200, (20_000, 2))
    apart = ((parts[:, None] - book.entries) ** 2).sum(axis=2)
    for some in np.split(np.arange(len(parts)), 4):  # later batches meet remembered cells
        code, error = book.nearest(parts[some])
        assert np.array_equal(code, apart[some].argmin(axis=1)) and np.array_equal(error, apart[some].min(axis=1))
    assert book.possible.mean() < 0.5


def test_codes_of_odd_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert vector_codes.compress(spark.createDataFrame([], schema)).rows.count() == 0
    rows = [(1, []), (1, [1e30, 0.5]), (None, [0.25] * 9), (2, [0.25] * 9)]
    coded = vector_codes.compress(spark.createDataFrame(rows, schema), parts=4)
    assert coded.codebooks.shape == (4, 4, 3)  # filled up to a length that four parts divide
    assert [row.error for row in coded.rows.collect()] == [0] * 4


# ------------------------------------------------------------------ token counts


def test_token_counts(docs, texts, nothing):
    plain = tokenizer(plain=False)
    rows = Counter(map(tuple, token_counts.token_counts(docs).collect()))
    wanted = [(i, texts[i] or "") for i in [*range(len(texts)), 3]]
    assert rows == Counter((i, len(text.encode()), len(plain.encode(text, add_special_tokens=False).ids)) for i, text in wanted)
    assert token_counts.token_counts(nothing).count() == 0


def test_every_character_is_counted_as_by_the_tokenizer():
    """Characters of all planes next to letters, digits and blanks, and with no pre-token known beforehand."""
    plain, lengths = tokenizer(plain=False), token_counts.Lengths(None, [])
    draw = random.Random(2)
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    samples = [draw.sample(characters, 40) for _ in range(300)] + [characters[i : i + 40] for i in range(0, 0x3000, 40)]
    for some in samples:
        text = "".join(f"a{c}1{c} {c}b  " for c in some)
        assert token_counts.count_tokens(text, lengths) == len(plain.encode(text, add_special_tokens=False).ids)


def test_long_texts_are_cut_where_no_token_spans():
    plain, lengths = tokenizer(plain=False), token_counts.Lengths(None, [" the", "a"])
    draw = random.Random(7)
    text = "".join(draw.choices(["the", " ", "  ", "\n", "\t ", "don't", "12", "é", "<|endoftext|>", "!?"], k=3000))
    parts = list(byte_bpe.stretches(text, size=50))
    assert "".join(parts) == text and len(parts) > 50
    whole = plain.encode(text.replace("|", ""), add_special_tokens=False).ids
    assert [i for part in byte_bpe.stretches(text.replace("|", ""), size=50) for i in byte_bpe.encode(part)] == whole
    for odd in (text, "x" * 3_000_000, "ab " * 500_000, "a" + " " * 1_200_000 + "b"):
        assert token_counts.count_tokens(odd, lengths) == len(plain.encode(odd, add_special_tokens=False).ids)


# ------------------------------------------------------------------ alignment


def piece_bytes(model: sentencepiece.SentencePieceProcessor, number: int) -> bytes:
    piece = model.id_to_piece(number)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()


@pytest.mark.parametrize("carried", [0, 40, 1 << 20])
def test_alignment_equals_a_comparison_of_all_tokens(docs, texts, nothing, carried):
    """Each token of one side is compared with each of the other, whatever share of the counts the tasks carry."""
    first = tokenizer(plain=True)
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    used = [*range(len(texts)), 3]
    links, groups, sizes = {}, {}, {}
    for i, text in enumerate(texts):
        links[i], groups[i], sizes[i] = [], [], (0, 0)
        if not text:
            continue
        sides = []
        found = first.encode(f" {text}", add_special_tokens=False)
        whole = f" {text}".encode()
        for ids, tokens in (
            (found.ids, [byte_bpe_token(first, number) for number in found.ids]),
            (second.encode(text), [piece_bytes(second, number) for number in second.encode(text)]),
        ):
            assert b"".join(tokens) == whole
            ends = np.cumsum([len(token) for token in tokens]).tolist()
            sides.append([(number, end - len(token), end) for number, token, end in zip(ids, tokens, ends, strict=True)])
        left, right = sides
        sizes[i] = len(left), len(right)
        links[i] = [(a, b) for a, s, e in left for b, t, f in right if s < f and t < e]
        last = 0
        for cut in sorted({e for *_, e in left} & {e for *_, e in right}):
            inside = [",".join(str(number) for number, _, end in side if last < end <= cut) for side in sides]
            groups[i].append("|".join(inside))
            last = cut
    counts = Counter(link for i in used for link in links[i])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = alignment.align_tokenizers(docs, carried=carried).collect()
    assert sorted(row.doc_id for row in rows) == sorted(used)
    for row in rows:
        own, written = links[row.doc_id], ";".join(groups[row.doc_id])
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (*sizes[row.doc_id], len(groups[row.doc_id]), len(own))
        assert row.n_best == sum(counts[link] == most[link[1]] for link in own)
        assert row.count_sum == sum(counts[link] for link in own)
        assert row.groups == (hashlib.sha256(written.encode()).hexdigest() if written else "")
    assert carried or alignment.align_tokenizers(nothing).count() == 0


def byte_bpe_token(tokenizer: Tokenizer, number: int) -> bytes:
    """A token's bytes; the vocabulary writes bytes that do not print as letters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    at = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    return bytes(at[character] for character in tokenizer.id_to_token(number))


def test_long_texts_align_in_stretches(monkeypatch):
    text = "".join(random.Random(5).choices(["straße ", "数据", "\n\n", "   ", "word", "\u0001", "😀 "], k=400))
    whole = alignment._aligned_text(text, None)
    monkeypatch.setattr(alignment, "stretches", lambda text: byte_bpe.stretches(text, 40))
    assert len(list(alignment.stretches(text))) > 5 and alignment._aligned_text(text, None) == whole
