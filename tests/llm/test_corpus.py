"""Mixing, sharding, packing, token counts and vector search on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playpulse.llm import mixing, neighbours, packing, sharding, token_scan, tokens, vector_dedup

# ---------------------------------------------------------------- mixing


def test_targets_stop_at_three_times_a_source():
    targets = mixing.weighted_targets({"a": 100, "b": 10, "c": 0, None: 90}, {"a": 1, "b": 2, "c": 3, None: 1}, 3)
    assert targets["b"] == 30 and targets["c"] == 0 and sum(targets.values()) == pytest.approx(200)
    assert targets["a"] == pytest.approx(85) == targets[None]


def test_flow_shares_overlapping_documents_and_repeats_evenly():
    # Source 0 can only draw on the shared pattern once source 1 has left it room.
    patterns = [((0, 1), 100), ((1,), 100)]
    flow = mixing.route(patterns, [150, 150])
    assert sum(f.get(0, 0) for f in flow) == 150 and sum(f.get(1, 0) for f in flow) == 150
    used = [sum(f.values()) for f in flow]
    assert sum(used) == 300 and max(used) <= 200  # 100 words twice each, none three times
    assert mixing.route([((0,), 10)], [100]) == [{0: 30}]


def test_independent_groups_flow_as_in_one_network():
    r = random.Random(2)

    def outcome(patterns, flows):
        used = [sum(f.values()) for f in flows]
        repeats = [mixing.REPEAT_COSTS[k] * min(words, max(0, u - k * words)) for u, (_, words) in zip(used, patterns) for k in range(3)]
        return sum(used), sum(repeats)

    for _ in range(200):
        n = r.randint(1, 8)
        quotas = [r.randint(0, 40) for _ in range(n)]
        patterns = [(sorted(r.sample(range(n), r.randint(1, min(n, 2)))), r.randint(0, 9)) for _ in range(r.randint(0, 8))]
        flows = mixing.route_groups(patterns, quotas)
        assert outcome(patterns, flows) == outcome(patterns, mixing.route(patterns, quotas))
        assert all(set(f) <= set(sources) for f, (sources, _) in zip(flows, patterns))
        assert all(sum(f.get(s, 0) for f in flows) <= q for s, q in enumerate(quotas))


def test_mix_of_more_sources_than_one_network_could_take(spark):
    df = spark.range(60_000).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 5 as int)) as text", "concat('site', id) as source")
    # A source's only document is taken as often as fits into the source's target.
    got = mixing.mix_documents(df).selectExpr("count(*)", "min(round(target) - taken)", "max(round(target) - taken - size)").first()
    assert got[0] == 60_000 and got[1] >= 0 and got[2] < 0


def test_mix_reaches_its_targets(spark):
    r = random.Random(1)
    rows = [(i, "w " * r.randint(0, 60), r.choice(["s1", "s2", "s3", None])) for i in range(3000)]
    rows += [(5000, None, "s1"), (5001, "", "s4"), (5002, "x " * 20_000, "s2")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_documents(df).collect()
    again = {x.doc_id: x.taken for x in mixing.mix_documents(df.repartition(7)).collect()}
    assert {x.doc_id: x.taken for x in got} == again and len(got) == len(rows)
    size = {i: len((t or "").split()) for i, t, _ in rows}
    assert all(x.size == size[x.doc_id] and x.taken in {k * x.size for k in range(4)} for x in got)
    taken, target = {}, {}
    for (_, _, source), x in zip(sorted(rows), sorted(got, key=lambda x: x.doc_id)):
        taken[source] = taken.get(source, 0) + x.taken
        target[source] = x.target
    assert all(abs(taken[s] - target[s]) <= 10 for s in taken)
    assert mixing.mix_documents(df.limit(0)).count() == 0


# ---------------------------------------------------------------- sharding


def test_rebalancing_moves_few_slots_and_levels_sizes():
    r = random.Random(2)
    sizes = {s: r.randint(0, 1000) for s in range(512)}
    first = sharding.build_map(sizes, 7, 512)
    grown = sharding.rebalance(first, sizes, 8)
    load = lambda placed, n: [sum(sizes[s] for s in placed if placed[s] == k) for k in range(n)]
    assert max(load(first, 7)) - min(load(first, 7)) <= 1000
    assert max(load(grown, 8)) - min(load(grown, 8)) <= 1000
    moved = [s for s in first if first[s] != grown[s]]
    assert len(moved) <= 512 / 8 * 1.5
    shrunk = sharding.rebalance(grown, sizes, 6)
    assert set(shrunk.values()) == set(range(6)) and set(shrunk) == set(first)


def test_shards_hold_every_document_once(spark, tmp_path):
    r = random.Random(3)
    rows = [(i, "é" * r.randint(0, 300), i % 3) for i in range(2000)] + [(9000, None, 0), (9001, "", 0), (5, "twice", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = sharding.shard_documents(df, str(tmp_path), shards=4, slots=256).collect()
    sharding.shard_documents(df, str(tmp_path), shards=4, slots=256)
    assert sharding.load_map(spark, str(tmp_path), 2).count() == 256
    known = sorted((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert sorted((x.doc_id, x.size, x.text_crc32) for x in got) == known
    for shard in range(4):
        mine = [x for x in got if x.shard == shard]
        assert sorted(x.place for x in mine) == list(range(len(mine)))
    assert sharding.shard_documents(df.limit(0), str(tmp_path / "empty")).count() == 0


# ---------------------------------------------------------------- packing


@pytest.mark.parametrize("most", [100, 60, 25])
def test_packing_is_close_to_the_bound(most):
    r = random.Random(most)
    sizes = [r.randint(1, most) for _ in range(3000)]
    bins = packing.pack(sizes, 100)
    assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in b) <= 100 for b in bins)
    bound = max(-(-sum(sizes) // 100), sum(s > 50 for s in sizes))
    assert len(bins) <= bound * 1.02 + 1


def test_swaps_empty_a_bin_that_best_fit_leaves():
    # Largest first, best fit needs four bins of 10; an exchange makes room for three.
    sizes = [6, 5, 5, 4, 4, 3, 3]
    bins = packing._Bins(sizes, 10)
    for i in range(len(sizes)):
        bins.best_fit(i)
    before = sum((10 - f) ** 2 for f in bins.free)
    bins.improve()
    assert sum((10 - f) ** 2 for f in bins.free) >= before
    assert len([b for b in bins.items if b]) == 3


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    r = random.Random(10)
    named = [None, "", " ", "One <|endoftext|> two", "<|ENDOFTEXT|>", "\u0130. x", "a_. b", "\x1c. a", "x " * 5000, "word. " * 1365 + "end"]
    return named + ["".join(r.choice("ab \u0130\u00df\u00c9.,'-_<|>\n\t0 9\u00bb\u2026\x1c\xa0") for _ in range(r.randint(0, 40))) for _ in range(3000)]


def test_ids_equal_the_tokenizer(vocabulary):
    tokenizer, texts = Tokenizer.from_file(vocabulary), odd_texts()
    for text, coded in zip(texts, tokens.WordEncoder(vocabulary).encode_all(texts)):
        assert np.frombuffer(coded, "<u4").tolist() == (tokenizer.encode(text, add_special_tokens=False).ids if text else [])
    tokenizer.encode_special_tokens = True
    (coded,) = tokens.WordEncoder(vocabulary, plain=True).encode_all(["One <|endoftext|> two"])
    assert np.frombuffer(coded, "<u4").tolist() == tokenizer.encode("One <|endoftext|> two", add_special_tokens=False).ids


def test_packed_pieces_hold_every_document(spark, vocabulary):
    tokenizer, texts = Tokenizer.from_file(vocabulary), odd_texts()[:300]
    df = spark.createDataFrame([*enumerate(texts), (7, "again"), (None, "no id")], "doc_id long, text string")
    wanted = []
    for i, text in [*enumerate(texts), (7, "again"), (None, "no id")]:
        ids = [*(tokenizer.encode(text, add_special_tokens=False).ids if text else []), 0]
        for n, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at : at + 2048], "<u4")
            wanted.append((i, n, at, len(part), zlib.crc32(part.tobytes())))
    got = packing.pack_documents(df, vocabulary).collect()
    assert sorted(map(repr, wanted)) == sorted(repr((x.doc_id, x.piece, x.start, x.length, x.ids_crc32)) for x in got)
    held = {}
    for x in got:
        held.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for places in held.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 2048
    assert packing.pack_documents(df.limit(0), vocabulary).count() == 0


# ---------------------------------------------------------------- token files


@pytest.mark.parametrize("block", [1, 3, 64, 10_000])
def test_token_counts_equal_a_plain_scan(spark, tmp_path, block):
    r = random.Random(4)
    files = {"a": [r.choice([0, 5, 6, 7]) for _ in range(500)], "b": [5] * 40, "c": [0], "d": [], "e": [0, 0, 5, 0]}
    for name, tokens in files.items():
        np.array(tokens, "<u2").tofile(tmp_path / name)
    expected = []
    for name, tokens in files.items():
        start, document = 0, 0
        for i, t in enumerate([*tokens, None]):
            if t == 0 or t is None and start < len(tokens):
                expected.append((name, document, start, i - start, t == 0))
                start, document = i + 1, document + 1
    got = token_scan.count_tokens(spark, str(tmp_path), 0, block_tokens=block).collect()
    assert sorted((x.file.rpartition("/")[2], x.document, x.start, x.tokens, x.closed) for x in got) == sorted(expected)


# ---------------------------------------------------------------- vectors


def odd_vectors(dim):
    return [None, [], [0.0] * dim, [float("nan")] * dim, [None] + [1.0] * (dim - 1), [float("inf")] * dim, [1.0] * (dim - 1)]


def test_near_vectors_equal_brute_force(spark):
    r = np.random.default_rng(5)
    rows = []
    for group in range(30):
        centre = r.normal(size=24)
        for _ in range(r.integers(1, 12)):
            rows.append((len(rows), (centre + r.normal(size=24) * r.choice([0.0, 0.1, 0.15])).tolist(), int(group % 3)))
    count = len(rows)
    rows += [(count + i, v, 1) for i, v in enumerate(odd_vectors(24))] + [(900, rows[0][1], None)]
    got = {x.vec_id: x for x in vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([v for _, v, _ in rows[:count]], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([g for _, _, g in rows[:count]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    group = np.arange(count)
    for _ in range(count):
        group = np.where(linked, group[None, :], count).min(axis=1)
    assert [got[i].n_links for i in range(count)] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(count)] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in got if i >= count) and len(got) == len(rows)
    assert vector_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("common", [0.0, 0.5, 0.8])
def test_near_vectors_with_a_common_direction_are_found(spark, common):
    r = np.random.default_rng(11)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    base = unit(r.normal(size=(3000, 64)))
    base = np.sqrt(1 - common) * base + np.sqrt(common) * np.eye(64)[0]  # a mean cosine of `common`
    aside = r.normal(size=base.shape)
    aside = unit(aside - (aside * unit(base)).sum(1, keepdims=True) * unit(base))
    copies = unit(base) * 0.981 + aside * np.sqrt(1 - 0.981**2)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([base, copies]))]
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("n_links > 0").count() >= 0.98 * 6000


def test_keys_grow_with_the_rows_and_tables_with_the_angle():
    r = np.random.default_rng(12)
    spread = r.normal(size=(500, 32))
    spread /= np.linalg.norm(spread, axis=1, keepdims=True)
    plans = [vector_dedup.plan_keys(spread, rows, 0.98) for rows in (100, 10_000, 1_000_000)]
    assert [b for _, b in plans] == sorted({b for _, b in plans}) and vector_dedup.plan_keys(spread / 2, 10_000, 0.98)[0] > plans[1][0]


def test_search_finds_the_nearest_vectors(spark):
    r = np.random.default_rng(6)
    base = r.normal(size=(700, 16)) * r.uniform(0.5, 2, size=(700, 1))
    base[300:420] = base[299]  # a vector that fills a large part of the table
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(1000 + i, v) for i, v in enumerate(odd_vectors(16))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id % 20 = 0"), 10, shard_rows=300).collect()
    got = {}
    for x in sorted(found, key=lambda x: x["rank"]):
        got.setdefault(x.query_id, []).append(x)
    hits = 0
    assert set(got) == set(range(0, 700, 20))
    for query, mine in got.items():
        score = base @ base[query]
        order = [i for i in np.lexsort((np.arange(700), -np.round(score, 9))) if i != query][:10]
        assert [x["rank"] for x in mine] == list(range(1, 11)) and all(abs(x.score - score[x.vec_id]) < 1e-9 for x in mine)
        hits += len({x.vec_id for x in mine} & set(order))
    assert hits >= 0.95 * 10 * len(got)
    few = df.where("vec_id < 5")
    assert neighbours.nearest(few, few).count() == 20
    assert neighbours.nearest(df.limit(0), df).count() == 0


def test_search_finds_neighbours_beside_huge_and_tiny_vectors(spark):
    r = np.random.default_rng(9)
    base = r.normal(size=(600, 16))
    base[:3] *= np.array([[1e4], [1e20], [1e-20]])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)], "vec_id long, embedding array<double>")
    found = {(x.query_id, x.vec_id) for x in neighbours.nearest(df, df.where("vec_id < 40"), 10).collect()}
    score = base[:40] @ base.T
    score[np.arange(40), np.arange(40)] = -np.inf
    best = {(q, int(i)) for q in range(40) for i in np.argsort(-score[q])[:10]}
    assert len(found) == 400 and len(found & best) >= 0.95 * 400
