"""Each operator against a brute-force version or an exact round trip, over small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from credence.llm import exact_dedup, language_model, line_dedup, mixing, neighbours, packing
from credence.llm import simhash, substring_dedup, surrogates, toxicity

def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def components(size: int, near) -> list[int]:
    group = list(range(size))
    for i in range(size):
        for j in range(i):
            if group[i] != group[j] and near(i, j):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_exact_copies(docs, texts, nothing):
    rows = exact_dedup.find_copies(docs).collect()
    all_texts = [text or "" for text in [*texts, texts[3]]]
    assert len(rows) == len(all_texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.group_size == all_texts.count(text)
        assert row.keep_id == max(i for i, other in enumerate(texts) if (other or "") == text)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert sum(row.kept for row in rows) == len(set(all_texts))
    assert exact_dedup.find_copies(nothing).count() == 0


def test_chunks_join_to_the_text(spark):
    text = "".join(random.Random(1).choices("ab\n", weights=[50, 50, 1], k=30_000)) + "é" * 20_000
    df = spark.createDataFrame([(text,)], "text string")
    assert "".join(df.select(exact_dedup.content_chunks(F.col("text"))).first()[0]) == text


def test_near_duplicates(docs, texts, nothing):
    prints = [simhash.simhash((text or "").encode(), 4) for text in texts]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words(texts[8].lower())[i : i + 4]), 42) for i in range(len(words(texts[8])) - 3)]
    assert prints[8] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    for row in simhash.near_duplicates(docs).collect():
        assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", group[row.doc_id])
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_row_of_each_group_stays_also_where_ids_repeat(spark):
    """Made-up rows: an id may stand twice with the same text, with another text, or be NULL."""
    one, two, three = "some words that stand here", "quite another text than that", "a third one for good measure"
    rows = [(1, one), (1, one), (2, one), (2, two), (None, two), (None, three), (None, three), (3, None), (4, "")]
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, document string")
    first = simhash.drop_near_duplicates(table)
    assert first.columns == table.columns
    found = Counter((row.doc_id, row.text or "") for row in first.collect())
    assert found == Counter([(1, one), (2, two), (None, three), (3, "")])
    last = Counter((row.doc_id, row.text or "") for row in exact_dedup.drop_copies(table).collect())
    assert last == Counter([(2, one), (2, two), (None, three), (4, "")])


def test_masks_cover_every_pair_within_the_radius():
    masks, draw = simhash.covering_masks(4), random.Random(2)
    for _ in range(5000):
        apart = sum(1 << bit for bit in draw.sample(range(64), 4))
        assert any(not mask & apart for mask in masks)


def test_large_buckets_are_linked_in_blocks(spark):
    """2,000 values in one bucket with room for 64: a chain in which only neighbours are near."""
    from credence.llm.buckets import near_links
    from credence.llm.components import components as joined

    members = spark.range(2000).select(F.lit(1).cast("bigint").alias("bucket"), F.col("id").alias("item"))
    links = near_links(members, lambda columns, a, b: np.abs(columns["item"][a] - columns["item"][b]) <= 1, most=64)
    assert {tuple(row) for row in links.collect()} == {(i, i + 1) for i in range(1999)}
    found = joined(links.filter("a <> 999")).groupBy("component").count().collect()
    assert {tuple(row) for row in found} == {(0, 999), (1000, 999)}


def test_mix_meets_its_targets(docs, texts, nothing):
    rows = mixing.take_words(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.take_words(docs).collect()), key=str)
    total = sum(row["size"] for row in rows)
    targets = {row.source: row.target for row in rows}
    assert math.isclose(sum(targets.values()), 1.5 * total)
    for source, target in targets.items():
        assert abs(sum(row.taken for row in rows if row.source == source) - target) <= 3
    assert all(row["size"] == len(words(texts[row.doc_id])) and row.taken <= 2 * row["size"] for row in rows)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(row.text)) for row in mixed.collect()) == sum(row.taken for row in rows)
    assert mixing.take_words(nothing).count() == 0


def test_mix_cuts_one_document_a_source_also_without_ids(spark):
    rows = [(None, f"{i} " + "word " * (i % 7 + 3), "ab"[i % 2]) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = [row.text for row in mixing.mix_documents(table, weights=(1, 3), share=0.5).collect()]
    assert len(set(mixed) - {text for _, text, _ in rows}) <= 2 and 0 < len(mixed) < 400
    taken = mixing.take_words(table, weights=(1, 3), share=0.5).groupBy("source").agg(F.sum("taken"), F.first("target"))
    assert all(abs(words - target) <= 1 for _, words, target in taken.collect())


def test_packing_is_a_round_trip(docs, texts, nothing):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs.coalesce(1), length=256).collect()
    for i, text in enumerate(texts):
        if i != 3:
            pieces = sorted((row for row in rows if row.doc_id == i), key=lambda row: row.start)
            ids = np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist()
            assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END]
            assert all(row.doc_tokens == len(ids) for row in pieces)
    sequences: dict[int, int] = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + len(row.ids) // 4
    padding = sum(256 - size for size in sequences.values() if size & (size - 1))
    assert max(sequences.values()) <= 256 and padding < 0.05 * sum(sequences.values())
    assert packing.pack_documents(nothing).count() == 0


def test_packing_of_long_texts_and_short_sequences(spark):
    """A text of over a million blanks, a long word, and sequences shorter than the usual distance of cuts."""
    rows = [(1, "a" + " " * 1_200_000 + "b"), (2, "x" * 50_000), (3, "no sentence ends here " * 40)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    pieces = packing.pack_documents(table.coalesce(1), length=16).collect()
    assert max(row.offset + len(row.ids) // 4 for row in pieces) == 16
    sizes = Counter()
    for row in pieces:
        sizes[row.doc_id] += len(row.ids) // 4
    assert all(sizes[row.doc_id] == row.doc_tokens for row in pieces) and sizes[1] > 1_200_000


def test_windows_are_the_cheapest():
    draw = random.Random(4)
    for _ in range(50):
        at = np.array([0, *sorted(draw.sample(range(1, 60), 20)), 60])
        at = np.unique(np.concatenate([at, np.arange(0, 60, 9)]))
        penalty = np.array([draw.randint(0, 5) for _ in at])
        cost = [0] + [10**9] * (len(at) - 1)
        for j in range(1, len(at)):
            cost[j] = min(cost[i] + 12 - (at[j] - at[i]) + penalty[j] for i in range(j) if at[j] - at[i] <= 12)
        edges = packing.best_windows(at, penalty, 12, last=True)
        where = {position: i for i, position in enumerate(at.tolist())}
        assert cost[-1] == sum(12 - (b - a) + penalty[where[b]] for a, b in zip(edges, edges[1:], strict=False))


def test_repeated_passages(docs, texts, nothing):
    window = 35
    split = [words(text) for text in [*texts, texts[3]]]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    for row in substring_dedup.remove_repeats(docs, window).collect():
        own = split[row.doc_id]
        gone = {i + k for i in range(len(own) - window + 1) if seen[tuple(own[i : i + window])] > 1 for k in range(window)}
        assert row.text.encode() == b" ".join(w for i, w in enumerate(own) if i not in gone)
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
    assert substring_dedup.remove_repeats(nothing, window).count() == 0


def edit_distance(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_edit_distance_and_shared_segments():
    draw = random.Random(3)
    pairs = [[bytes(draw.choices(b"ab", k=draw.randint(3, 12))) for _ in range(3000)] for _ in range(2)]
    for edits in (1, 2, 3):
        near = line_dedup.within_edits(*pairs, edits)
        for a, b, hit in zip(*pairs, near, strict=True):
            assert hit == (edit_distance(a, b) <= edits)
            if hit:
                held = [{(s, x[i:j]) for i, j, s in line_dedup.entries(len(x), edits)} for x in (a, b)]
                assert held[0] & held[1]


def test_edit_distance_of_long_lines_with_edits_far_apart():
    draw = random.Random(4)
    pairs = [(b"", b""), (b"", b"ab"), (b"abc", b""), (b"same", b"same")]
    for _ in range(150):
        line = bytes(draw.choices(b"abcdefgh ", k=draw.randint(20, 200)))
        changed = bytearray(line)
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(changed))
            changed[at : at + draw.randint(0, 1)] = draw.choices(b"abcxyz", k=draw.randint(0, 1))
        pairs.append((line, bytes(changed)))
    near = line_dedup.within_edits(*map(list, zip(*pairs, strict=True)), 2)
    assert near.tolist() == [edit_distance(a, b) <= 2 for a, b in pairs]


def test_an_edit_is_a_character_in_every_script():
    draw = random.Random(8)
    for letters in ("数据模型训练语言文本", "абвгдежзик", "aéß数😀я"):
        for size in (7, 12, 30):
            line = "".join(draw.choices(letters, k=size))
            for edits, near in ((2, True), (3, False)):
                changed = list(line)
                for at in draw.sample(range(size), edits):
                    changed[at] = "Ω本"[at % 2]
                pair = [line.encode(), "".join(changed).encode()]
                assert line_dedup.within_edits(pair[:1], pair[1:], 2).tolist() == [near]
                if near:
                    assert set(line_dedup.keyed_parts(pair[0], 2)) & set(line_dedup.keyed_parts(pair[1], 2))
                    assert np.abs(line_dedup.letters(pair[0]) - line_dedup.letters(pair[1])).sum() <= 4


def test_repeated_lines(spark, docs, nothing):
    line = "a line that is long enough to count"
    made_up = [(1, f"{line}\nshort\nother words stand in this line"), (2, f"{line}!\nshort\n{line}"), (3, None), (4, line)]
    made_up.append((5, "a line that is long enough to differ"))
    rows = spark.createDataFrame(made_up, "doc_id bigint, text string")
    kept = {row.doc_id: (row.text, row.removed_lines) for row in line_dedup.drop_repeated_lines(rows).collect()}
    assert kept == {1: (made_up[0][1], 0), 2: ("", 3), 3: (None, 0), 4: ("", 1), 5: (made_up[4][1], 0)}
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()
    chain = ["line number " + "b" * i + "a" * (16 - i) for i in range(12)]  # each one edit from the next
    rows = spark.createDataFrame([*enumerate(chain), (12, chain[4])], "doc_id bigint, text string")
    kept = {row.doc_id for row in line_dedup.drop_repeated_lines(rows).collect() if row.text}
    assert kept == {0, 3, 6, 9}
    brief = spark.createDataFrame([(1, "Yes.\n\nNo."), (2, "No.\n\nYet.\nYes.")], "doc_id bigint, text string")
    kept = {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(brief).collect()}
    assert kept == {1: "Yes.\n\nNo.", 2: "\nYet."}  # equal short lines go, similar ones and blank ones stay
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_lines_of_equal_length_are_treated_alike_in_every_script(spark):
    letters = {"en": "abcdefghij klmnop qrstuvw", "zh": "数据模型训练语言文本清洗去重质量评估采样混合打包编码词"}
    for size, edited in ((19, False), (22, True)):
        rows = [(i, name, line[:size]) for i, (name, line) in enumerate(letters.items())]
        rows += [(i + 10, name, line[:4] + "Ω" + line[5:size]) for i, name, line in rows for line in [letters[name]]]
        kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, lang string, text string"))
        assert {row.doc_id for row in kept.collect() if row.removed_lines} == ({10, 11} if edited else set())


def test_neighbours_recall(spark):
    noise = np.random.default_rng(1)
    vectors = noise.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[0]  # a tenth of all rows is one vector
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [math.nan] * 16), (9060, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=20, block=1000).toPandas()
    assert sorted(found.query_id.unique()) == list(range(0, 3000, 100))
    hits = 0
    for query, near in found.groupby("query_id"):
        scores = (vectors.astype(float) * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        assert list(near.sort_values("rank").score) == sorted(near.score, reverse=True)
        hits += len(set(best) & set(near.vec_id))
    assert hits >= 0.9 * 20 * 30
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    few = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (None, [9.0, 9.0])]
    few = neighbours.nearest_neighbours(spark.createDataFrame(few, "vec_id bigint, embedding array<float>"), F.lit(True), k=2)
    assert sorted((row.query_id, row["rank"], row.vec_id) for row in few.collect()) == [
        (1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)
    ]


def test_queries_go_only_to_blocks_that_can_hold_a_neighbour(spark):
    """Vectors in 64 clusters: with four times the blocks, a query visits few more of them."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(64, 16)) * 4
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    vectors = np.repeat(centres, 100, axis=0) + draw.normal(size=(6400, 16)) * 0.01
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame([*enumerate(vectors.tolist())], "vec_id bigint, embedding array<double>")
    table = table.withColumn("is_query", F.col("vec_id") % 40 == 0)
    visits = []
    for block in (800, 200):
        stored, reach = neighbours.divided(table, 6400, block)
        stored = stored.cache()
        found = neighbours._search(stored, stored.filter("is_query"), 5)
        visits.append((stored.select("block").distinct().count(), neighbours.further_blocks(stored, reach, found, 5).count()))
        assert visits[-1][1] < 0.5 * 160 * visits[-1][0]
    assert visits[1][0] >= 3 * visits[0][0] and visits[1][1] < 2 * max(visits[0][1], 160)
    found = neighbours.nearest_neighbours(table.drop("is_query"), F.col("vec_id") % 40 == 0, k=5, block=200).collect()
    best = {i: set(np.argsort(-(vectors @ vectors[i]), kind="stable")[:6].tolist()) - {i} for i in range(0, 6400, 40)}
    assert len(found) == 5 * 160 and sum(row.vec_id in best[row.query_id] for row in found) >= 0.9 * len(found)


def test_toxicity_learns_pairs(spark, nothing):
    """Made-up labels: only "rude" next to "group" is toxic, either word alone is not."""
    draw = random.Random(6)
    filler = [f"w{i}" for i in range(50)]
    rows = []
    for i in range(3000):
        signs = draw.choice([["rude", "group"], ["rude"], ["group"], []])
        rows.append((i, " ".join(draw.sample(filler, 8) + signs), int(len(signs) == 2)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    machine = toxicity.fit_on(table.filter("doc_id % 3 > 0"), table.filter("doc_id % 3 > 0"))
    tested = toxicity.score(table.filter("doc_id % 3 = 0"), machine).toPandas()
    assert ((tested.score >= 0.5) == (tested.toxic == 1)).mean() > 0.98
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    assert all(0 <= row.score < 0.5 for row in toxicity.score(odd, machine).collect())
    assert toxicity.score(nothing, toxicity.fit_on(nothing, table.limit(0))).count() == 0


def test_toxicity_learns_pairs_of_words_that_are_harmless_alone(spark):
    """Made-up labels: "rude" and "group" stand as often in harmless texts, but together only in toxic ones."""
    for size in (80, 2000):
        draw = random.Random(size)
        filler = [f"w{i}" for i in range(50)]
        signs = [(["rude", "group"], 1), (["other", "words"], 1), (["rude"], 0), (["group"], 0)]
        made_up = [(" ".join(draw.sample(filler, 8) + words), toxic) for words, toxic in draw.choices(signs, k=2 * size)]
        sets, labels = [toxicity.terms(text.encode()) for text, _ in made_up], np.array([toxic for _, toxic in made_up], float)
        machine = toxicity.fit(sets[:size], labels[:size])
        assert ((machine.margins(sets[size:]) >= 0) == (labels[size:] == 1)).mean() > 0.97


def test_toxicity_sums_all_pairs():
    noise = np.random.default_rng(2)
    known = np.arange(0, 60, 2, dtype=np.uint32)
    machine = toxicity.FactorizationMachine(known, 0.3, noise.normal(size=30), noise.normal(size=(30, 4)))
    sets = [noise.choice(60, size, replace=False).astype(np.uint32) for size in (0, 1, 7, 30)]
    for text, margin in zip(sets, machine.margins(sets), strict=True):
        own = [int(term) // 2 for term in text if term % 2 == 0]
        pairs = sum(machine.vectors[a] @ machine.vectors[b] for i, a in enumerate(own) for b in own[:i])
        assert math.isclose(margin, 0.3 + machine.weights[own].sum() + pairs, abs_tol=1e-9)


def test_language_model(docs, texts, nothing):
    held_out = F.col("doc_id") % 5 == 0
    rows = language_model.score_texts(docs, held_out).collect()
    assert len(rows) == len(texts) + 1
    ends = [[*words(text.lower() if text else text), b""] for text in texts]
    counts = Counter(w for i, own in [*enumerate(ends), (3, ends[3])] if i % 5 for w in own)
    whole = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for row in rows:
        own = ends[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.1) / whole) for w in own))
        assert math.isfinite(row.score) and row.score < 0
    assert language_model.score_texts(nothing, held_out).count() == 0


def plain_counts(model: language_model.Model, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected transitions and emissions of one chain, by the unscaled forward-backward recursion."""
    states = len(model.move)
    ahead, back = [np.full(states, 1 / states) * model.emit[:, symbols[0]]], [np.ones(states)]
    for symbol in symbols[1:]:
        ahead.append(ahead[-1] @ model.move * model.emit[:, symbol])
    for symbol in symbols[:0:-1]:
        back.append(model.move @ (model.emit[:, symbol] * back[-1]))
    back, whole = back[::-1], ahead[-1].sum()
    moves, emits = np.zeros((states, states)), np.zeros((states, language_model.END + 1))
    for t, symbol in enumerate(symbols):
        if symbol != language_model.END:
            emits[:, symbol] += ahead[t] * back[t] / whole
        if t:
            moves += np.outer(ahead[t - 1], model.emit[:, symbol] * back[t]) * model.move / whole
    return moves, emits


def test_only_real_transitions_are_counted():
    """Five short texts: all their transitions, and none of the places that fill up the last row."""
    draw = np.random.default_rng(3)
    texts = [np.array([*draw.integers(0, 40, size), language_model.END], np.uint16) for size in (3, 0, 5, 2, 5)]
    chain = np.concatenate(texts)
    model = language_model.Model.first(chain)
    moves, emits = language_model.expected_counts(model, chain)
    plain = plain_counts(model, chain)
    assert math.isclose(moves.sum(), len(chain) - 1, rel_tol=1e-4)
    assert np.allclose(moves, plain[0], atol=1e-4) and np.allclose(emits, plain[1], atol=1e-4)


def test_empty_texts_are_unlikely_after_texts_with_words(spark):
    rows = [(i, f"word{i % 7} and more words {i}") for i in range(40)] + [(99, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(9)
    scored = language_model.score_texts(table, F.col("doc_id") == 99)
    assert 10 ** scored.filter("doc_id = 99").first().score < 0.01


def test_forward_recursion_is_exact():
    """Texts scored side by side get the sum over all state paths, multiplied out one by one."""
    model = language_model.Model.first(np.arange(50, dtype=np.uint16))
    texts = [np.array([*body, language_model.END], np.uint16) for body in ([], [3], [3, 5000, 7], [1] * 9)]
    for text, log in zip(texts, language_model.log_likelihoods(model, texts), strict=True):
        now = np.eye(language_model.STATES + 1)[-1]
        for symbol in text:
            now = now @ model.move * model.emit[:, symbol]
        assert math.isclose(log, math.log10(now.sum()), rel_tol=1e-9)


def test_surrogates(spark, docs):
    """The personal data is made up for the test."""
    text = (
        "Mrs. Anna Kovacs (anna.k+1@mail.example.com, ANNA.K+1@mail.example.com) called +1 (614) 555-8001, then "
        "(614) 555-8001 from 180.194.127.198. Anna paid with 4539 1488 0343 6467; api_key = 'deadbeef0123456789abcdef'."
    )
    new, found = surrogates.replace_entities(b"key", text)
    after = {old: surrogate for _, old, surrogate in found}
    assert not [old for old in after if old in new]
    assert after["anna.k+1@mail.example.com"].upper()[:8] == after["ANNA.K+1@mail.example.com"][:8]
    assert after["+1 (614) 555-8001"][3:] == after["(614) 555-8001"]
    assert after["Anna"].lower() in surrogates.GIVEN_NAMES[1] and new.count(after["Anna"]) == 2
    card = after["4539 1488 0343 6467"].replace(" ", "")
    assert card[-1] == surrogates._check_digit(card[:-1])
    assert surrogates.replace_entities(b"key", text)[0] == new != surrogates.replace_entities(b"other", text)[0]
    every = {tuple(surrogates.permuted(b"key", "x", [a, b, c], [3, 5, 7])) for a in range(3) for b in range(5) for c in range(7)}
    assert len(every) == 105
    rows = surrogates.replace_checked(docs, b"key")
    assert {(row.doc_id, row.text) for row in rows.collect()} == {(row.doc_id, row.text) for row in docs.collect()}


def test_no_two_spellings_share_a_surrogate(spark):
    """The personal data is made up for the test."""
    draw = random.Random(9)
    spellings = {
        "ip": [f"{a}.{b}.3.{c}" for a in ("1", "01", "001", "300") for b in ("2", "02", "12", "012") for c in range(0, 400, 7)],
        "iban": [f"DE{check:02d} 5001 0517 {tail} 3249 31" for check in range(100) for tail in ("5407", "5408")],
        "secret": ["".join(draw.choices(signs, k=16)) for signs in ("ab1", "AB1", "aAb1", "01", "ax", "Xb-") for _ in range(300)],
        "card": [f"4539 1488 0343 {last:04d}" for last in range(2000)],
    }
    for kind, originals in spellings.items():
        assert len({surrogates.surrogate(b"key", kind, old) for old in set(originals)}) == len(set(originals))
    names = [case(a + b + c + d) for a in "JPK" for b in "oae" for c in "hulk" for d in "nl" for case in (str.title, str.upper)]
    names += ["John", "JOhn", "JOHN", "Paul", "İo", "\u212aal", "Kal", *("".join(x) for x in zip("ИПОС" * 9, "вова" * 9, "аяно" * 9))]
    assert len({surrogates._name(b"key", name) for name in set(names)}) == len(set(names))
    texts = ["From 1.2.3.4", "From 1.02.3.4", "Mr John", "Mr JOhn", "DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00"]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    assert surrogates.replace_checked(rows, b"key").select("text").distinct().count() == len(texts)


def test_no_entity_keeps_its_original_in_any_script():
    """The personal data is made up for the test."""
    for text in (
        "张伟@example.com", "Иван.Петров@почта.рф", "+٤٩ ٣٠ ١٢٣٤ ٥٦٧٨", "Mr Li", "Mrs Wu", "Dr Αθηνά Παππά",
        "Herr Þórður Guðmundsson", "Mr Õ Ng", "नमन@example.in", "We met José Ñuñez", "Wei Zhang came",
    ):
        for key in (b"a", b"b", b"c", b"d", b"e"):
            new, found = surrogates.replace_entities(key, text)
            assert found and all(old != surrogate for _, old, surrogate in found)
            account = text.partition("@")[0]
            assert "@" not in text or not set(new.partition("@")[0]) >= set(account)
    lists = [[3], [20], [4, 3], [11, 11, 11, 11]]
    for sizes in lists:
        every = list(np.ndindex(*sizes))
        after = [tuple(surrogates.permuted(b"k", "x", list(values), sizes)) for values in every]
        assert set(after) == set(every) and all(a != b for a, b in zip(every, after, strict=True))
    assert len({surrogates._name(b"%d" % key, "John") for key in range(300)}) > 100


def test_long_words_take_little_time():
    """Made-up words of a megabyte, as encoded files have them."""
    import time

    for text in ("aB3" * 350_000, "key-" * 250_000 + "@", "1234567" * 150_000, "secret: " + "Zz9" * 300_000):
        start = time.process_time()
        surrogates.replace_entities(b"key", text)
        assert time.process_time() - start < 3


def test_secrets_of_letters_only_are_replaced():
    """The secrets are made up for the test."""
    for text in ("password: correct-horse-battery", "API_KEY=abcdefghijklmnopqrst"):
        new, found = surrogates.replace_entities(b"key", text)
        assert [kind for kind, _, _ in found] == ["secret"] and found[0][1] not in new


def test_whole_names_are_replaced():
    """The persons are made up for the test."""
    for text, names, kept in (
        ("Dr Anna Maria Schmidt came. Schmidt left.", "Anna Maria Schmidt", "Dr {} {} {} came. {2} left."),
        ("Then Prof. Dr. Hans Müller spoke.", "Hans Müller", "Then Prof. Dr. {} {} spoke."),
        ("We met Laura Kowalski-Berg. A dog barked.", "Laura Kowalski Berg", "We met {} {}-{}. A dog barked."),
        ("Mr. A. Lindqvist has A dog", "A Lindqvist", "Mr. {}. {} has A dog"),
        ("Frau Ilse von der Tann, Herr O'Brien", "Ilse Tann O Brien", "Frau {} von der {}, Herr {}'{}"),
        ("Господин Иван Петров и Мария Петрова", "Иван Петров Мария Петрова", "Господин {} {} и {} {}"),
        ("Laura sang. Paul, too.", "", "Laura sang. Paul, too."),
    ):
        new, found = surrogates.replace_entities(b"key", text)
        after = {old: surrogate for _, old, surrogate in found}
        assert set(after) == set(names.split())
        order = [after[name] for name in names.split()]
        assert new == kept.replace("{2}", order[2] if len(order) > 2 else "").format(*order)
