"""Collocations, spelling variants and repeated passages on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from playpulse.llm import collocations, passages, spelling

WORDS = ["Alpha", "beta", "gamma", "delta", "Épsilon", "zeta", "eta", "theta", "iota", "kappa"]


def plain_collocations(rows, most, least, share, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, most + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in frequent.items():
            inside = any(len(q) > len(p) and 100 * b >= share * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in frequent.items())
            if not inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return found


@pytest.mark.parametrize("most, chunk_words", [(3, 4), (3, 64), (4, 3)])
def test_collocations_equal_plain_counting(spark, monkeypatch, most, chunk_words):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk_words)
    r = random.Random(1)
    rows = [(None, "en"), ("", None), (" \n.", "en"), ("one", "xx"), ("very " * 3000, "en"), ("a\tb  c\x0bd. " * 20, None), ("a b c, " * 9, "und")]
    for _ in range(300):
        words = [r.choice(WORDS[: r.randint(2, 10)]) + r.choice(["", "", "", ".", ",", "\n", "\t"]) for _ in range(r.randint(0, 80))]
        rows += [(r.choice([" ", "  "]).join(words), r.choice(["en", "fr"]))] * r.choice([1, 1, 1, 4])
    df = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n int, phrase string")
    got = collocations.collocations(df.repartition(3), most, top=25).collect()
    assert {tuple(x) for x in got} == plain_collocations(rows, most, 10, 50, 25) and len(got) > 50


def test_collocations_keep_languages_apart_in_megabytes_of_text(spark):
    r = random.Random(4)
    rows = [(" ".join(r.choice(WORDS[i % 3 * 3 :]) for _ in range(40_000)), ["en", "fr", None][i % 3]) for i in range(15)]
    got = collocations.collocations(spark.createDataFrame(rows, "text string, lang string").coalesce(1), top=40).collect()
    assert {tuple(x) for x in got} == plain_collocations(rows, 3, 10, 50, 40) and len(got) > 50


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


# ---------------------------------------------------------------- spelling variants


def plain_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, shortest=5, least=3, times=2):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in counts.items() if len(w) >= shortest and c >= least}
    near = {w: sorted((v for v in n if plain_near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= times * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("block", [16_384, 7])
def test_spelling_variants_equal_plain_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    r = random.Random(2)
    letters = "abÉé"
    words = ["".join(r.choice(letters) for _ in range(r.randint(4, 9))) for _ in range(150)]
    texts = [" ".join(r.choice(words[: r.choice([5, 20, 150])]) for _ in range(60)) for _ in range(80)]
    texts += [None, "", "don't 12345", "x" * 3000 + " " + "x" * 3001 + " " + "x" * 2999] + ["long " + "y" * 20_000] * 3
    df = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string")
    got = {tuple(x) for x in spelling.spelling_variants(df).collect()}
    assert got == plain_variants(texts) and len({x[2] for x in got}) < len(got)


def test_spelling_variants_of_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


# ---------------------------------------------------------------- repeated passages


def plain_repeats(rows, length):
    order = lambda i: (i is None, i or 0)
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            s = data[at : at + length]
            first[s] = min(first.get(s, order(i)), order(i))
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if first[data[at : at + length]] < order(i):
                gone[at : at + length] = b"\1" * length
        spans = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        out.append((i, len(data), tuple(spans), bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("length, batches", [(50, 4), (20, 1), (50, 7)])
def test_removed_repeats_equal_plain_comparison(spark, tmp_path, length, batches):
    r = random.Random(3)
    prose = lambda n: " ".join(r.choice(WORDS) + str(r.randint(0, 99)) for _ in range(n))
    shared = [prose(r.randint(3, 40)) for _ in range(6)] + ["a" * 70, "ab" * 40]
    rows = [(None, None), (7, ""), (8, "short"), (9, "z" * 3000), (None, shared[0] * 2), (None, shared[0] * 2)]
    for i in range(120):
        text = "".join(r.choice([prose(r.randint(1, 30)), r.choice(shared), r.choice(shared)[3:-2]]) for _ in range(r.randint(0, 5)))
        rows += [(r.randint(0, 100), text)] * r.choice([1, 1, 1, 3])
        rows += [(200 + i, text)] * (i % 10 == 0)
    df = spark.createDataFrame([(t, i, 1, 2) for i, t in rows], "text string, doc_id long, start long, part int")
    got = passages.remove_repeats(df.repartition(5), str(tmp_path / "levels"), length, batches).collect()
    found = sorted(((x.doc_id, x.n_bytes, tuple(map(tuple, x.spans)), bytes(x.kept)) for x in got), key=repr)
    assert found == plain_repeats(rows, length) and sum(len(x.spans) for x in got) > 50


def test_levels_merge_like_binary_digits(spark, tmp_path):
    levels = passages.SuffixLevels(spark, str(tmp_path / "levels"), 4)
    texts = [f"{i} " * 40 + "the same long passage in every batch, and a little more" for i in range(6)]
    for text in texts:
        levels.add(spark.createDataFrame([(text,)], "text string"))
    entries = [sum(len(x.slots) // 4 for x in spark.read.parquet(path).collect()) for path in levels._written()]
    assert len(entries) == 6 and entries[3] > entries[1] > entries[0] and max(entries[4:]) < entries[3]
    assert len(levels.shared().table.nonzero()[0]) > 0


def test_no_repeats_in_an_empty_table(spark, tmp_path):
    assert passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "levels")).count() == 0
