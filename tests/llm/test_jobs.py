"""The ready-made runs over stored tables, and the whole document pipeline, over small tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from credence.llm import jobs
from credence.session import new_work_dir

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mé", "ti") for b in ("ra", "ne", "vo") for c in ("", "s", "nd", "lt")]


def is_toxic(text: str | None) -> bool:
    return "rude" in (text or "")


def remainder(doc_id: int, by: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % by


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Texts by id: a quarter are toxic, some repeat a text or a passage, one is NULL and one empty."""
    draw = random.Random(3)
    found: dict[int, str | None] = {}
    for i in range(600):
        own = draw.choices(WORDS, k=draw.randint(15, 60))
        found[i] = " ".join([*own, "rude", "fool"] if i % 4 == 0 else own)
    passage = " ".join(draw.choices(WORDS, k=40))
    found |= {601: found[1], 602: found[1], 603: f"{found[2]} {passage}", 605: f"{passage}\n{found[3]}", 606: None, 607: ""}
    return found


@pytest.fixture(scope="module")
def folder(spark, texts) -> str:
    """A folder of stored tables."""
    root = new_work_dir(spark, "tables")
    rows = [(i, text, "xx", [None, "b", "a"][i % 3], len(text or "")) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(is_toxic(text))) for i, text in texts.items()]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    vectors = np.random.default_rng(4).normal(size=(300, 16)).astype(np.float32).tolist()
    vectors = [(i, vector, i % 3 or None) for i, vector in enumerate(vectors)]
    spark.createDataFrame([*vectors, (300, None, 1)], "vec_id bigint, embedding array<float>, label int").write.parquet(
        f"{root}/embeddings.parquet"
    )
    return root


def test_language_model_learns_from_nine_tenths_of_the_ids(spark, folder, texts):
    rows = jobs.run_language_model(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(row.held_out == (remainder(row.doc_id, 10) == 0) for row in rows)
    learnt = sum(len((text or "").split()) + 1 for i, text in texts.items() if remainder(i, 10))
    assert {row.train_tokens for row in rows} == {learnt}


def test_packed_pieces_carry_the_checksum_of_their_ids(spark, folder, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows, ends = jobs.run_packing(spark, folder).collect(), {}
    for row in rows:
        ids = [*plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        piece = np.array(ids[row.start : row.start + row.length], "<u4")
        assert (row.ids_crc32, row.doc_tokens, row.length) == (zlib.crc32(piece.tobytes()), len(ids), len(piece))
        ends[row.doc_id] = ends.get(row.doc_id, 0) + row.length - row.doc_tokens / sum(r.doc_id == row.doc_id for r in rows)
    assert sorted(ends) == sorted(texts) and all(math.isclose(left, 0, abs_tol=1e-6) for left in ends.values())
    assert max(row.offset + row.length for row in rows) <= 2048


def test_toxicity_learns_from_four_fifths_of_the_ids(spark, folder, texts):
    rows = jobs.run_toxicity_scores(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(row.held_out == (remainder(row.doc_id, 5) == 0) and row.predicted == (row.score >= 0.5) for row in rows)
    assert all(row.predicted == is_toxic(texts[row.doc_id]) for row in rows)
    turned = new_work_dir(spark, "turned")  # wrong labels of held-out documents must change nothing
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{turned}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    labels = labels.withColumn("toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    labels.write.parquet(f"{turned}/labels.parquet")
    again = {row.doc_id: row.predicted for row in jobs.run_toxicity_scores(spark, turned).collect()}
    assert again == {row.doc_id: row.predicted for row in rows}


def test_copies_and_passages(spark, folder, texts):
    copies = {row.doc_id: row for row in jobs.run_exact_copies(spark, folder).collect()}
    passages = {row.doc_id: row for row in jobs.run_repeated_passages(spark, folder).collect()}
    assert sorted(copies) == sorted(passages) == sorted(texts)
    seen: dict[tuple[str, ...], int] = {}
    split = {i: (text or "").split() for i, text in texts.items()}
    windows = {i: [tuple(own[at : at + 35]) for at in range(len(own) - 34)] for i, own in split.items()}
    for window in (window for own in windows.values() for window in own):
        seen[window] = seen.get(window, 0) + 1
    for i, text in texts.items():
        same = [j for j, other in texts.items() if (other or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        row = copies[i]
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (max(same), len(same), i == max(same), digest)
        gone = {at + k for at, window in enumerate(windows[i]) if seen[window] > 1 for k in range(35)}
        kept = " ".join(word for at, word in enumerate(split[i]) if at not in gone)
        row = passages[i]
        assert (row.n_words, row.n_removed) == (len(split[i]), len(gone))
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_neighbours_and_codes_of_stored_vectors(spark, folder):
    stored = {row.vec_id: row for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if row.embedding}
    vectors = np.array([stored[i].embedding for i in sorted(stored)])
    found: dict[int, list[int]] = {}
    for row in jobs.run_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
        assert math.isclose(row.score, float(vectors[row.query_id] @ vectors[row.vec_id]), abs_tol=1e-9)
    assert sorted(found) == list(range(0, 300, 20)) and {len(near) for near in found.values()} == {20}
    best = {i: [j for j in np.argsort(-(vectors @ vectors[i]), kind="stable").tolist() if j != i][:20] for i in found}
    assert sum(len(set(best[i]) & set(found[i])) for i in found) >= 0.9 * 20 * len(found)
    rows = jobs.run_vector_codes(spark, folder).collect()
    assert sorted(row.vec_id for row in rows) == sorted(stored)
    sums: dict[int | None, int] = {}
    for row in rows:
        assert re.fullmatch("(0[0-9a-f]){8}", row.code)
        sums[stored[row.vec_id].label] = sums.get(stored[row.vec_id].label, 0) + row.error
    assert all(row.label_error == sums[stored[row.vec_id].label] for row in rows)
    assert len({row.codebooks_sha256 for row in rows}) == 1


def test_every_document_comes_back(spark, folder, texts):
    counts = {row.doc_id: row for row in jobs.run_token_counts(spark, folder).collect()}
    assert all(counts[i].n_bytes == len((text or "").encode()) for i, text in texts.items())
    assert all(row.over_limit == (row.n_tokens > 512) for row in counts.values())
    runs = (jobs.run_near_duplicates, jobs.run_source_mix, jobs.run_repeated_lines, jobs.run_tokenizer_alignment)
    for run in (*runs, jobs.run_surrogates):
        assert sorted(row.doc_id for row in run(spark, folder).select("doc_id").collect()) == sorted(texts), run.__name__


def test_each_pipeline_stage_works_on_what_the_last_one_kept(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        after = spark.read.parquet(path)
        assert name == "packing" or after.columns == docs.columns
        docs, kept[name] = after, [row.doc_id for row in after.select("doc_id").collect()]
    assert sorted(kept["toxicity"]) == sorted(i for i, text in texts.items() if not is_toxic(text))
    assert sorted(kept["line_dedup"]) == sorted(kept["toxicity"])
    # The copies of 1 lost their only line, so they are as empty as 606 and 607, and one of these four stays.
    assert 1 in kept["near_dedup"] and len({601, 602, 606, 607} & set(kept["near_dedup"])) == 1
    assert len(set(kept["near_dedup"])) == len(kept["near_dedup"]) > 400
    assert set(kept["source_mix"]) <= set(kept["near_dedup"]) and set(kept["packing"]) == set(kept["source_mix"])
