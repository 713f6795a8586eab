"""Toxicity, near copies, pseudonyms and page extraction on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from playpulse.llm import extraction, pseudonyms, text_dedup, toxicity
from playpulse.llm.components import connected_components
from playpulse.llm.labelled_pages import MARK, labelled_pages
from playpulse.llm.words import hash_words, shingle_sets

WORDS = [a + b for a in "ba ce di fo gu ha ke li mo nu".split() for b in "ra se ti vo zu la ne pi so tu".split()]


def prose(r: random.Random, count: int) -> str:
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ".", "\n"]) for _ in range(count))


# ---------------------------------------------------------------- words


def test_word_hashes_follow_words_not_places():
    parts = [b"one two", b"", b" two\tone\n", "één".encode()]
    found = hash_words(parts)
    per_text = [found.hashes[a:b].tolist() for a, b in zip(found.bounds, found.bounds[1:])]
    assert per_text[0] == per_text[2][::-1] and per_text[1] == [] and len(per_text[3]) == 1


def test_shingle_sets_have_the_size_of_exact_ones():
    r = random.Random(1)
    texts = [None, "", " \n ", "Alone", "a b", "a B A b a", " x y", *(prose(r, r.randint(1, 400)) for _ in range(50))]
    for width in (2, 5):
        exact = [len(text_dedup._shingles(t, width)) for t in texts]
        assert [len(s) for s in shingle_sets(texts, width)] == exact


# ---------------------------------------------------------------- components


def test_components_equal_union_find(spark):
    r = random.Random(2)
    links = [(r.randint(0, 120), r.randint(0, 120)) for _ in range(90)] + [(500 + i, 501 + i) for i in range(40)] + [(7, 7)]
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n: got.get(n, n) for n in linked} == {n: root(n) for n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# ---------------------------------------------------------------- near copies


def brute_groups(rows, width, percent):
    sets = {i: text_dedup._shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_near_copies_equal_brute_force(spark, width):
    r = random.Random(3)
    rows = [(0, None), (1, ""), (2, "alone"), (3, "ALONE"), (4, " "), (5, "very " * 5000)]
    for _ in range(25):
        words = prose(r, r.randint(20, 200)).split()
        rows.append((len(rows), " ".join(words)))
        for _ in range(r.randint(0, 5)):
            copy = [r.choice(WORDS) if r.random() < 0.02 else w for w in words]
            rows.append((len(rows), r.choice(["  ", "\n"]).join(copy).upper()))
    # Columns named like those that the operator works with must not disturb it.
    df = spark.createDataFrame([(t, i, 9, 9, "x") for i, t in rows], "text string, doc_id long, id long, component long, kept string")
    got = {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in text_dedup.near_duplicates(df.repartition(5), width).collect()}
    assert got == brute_groups(rows, width, 80)


def test_near_copies_round_a_common_passage(spark):
    # Every text is 79 % like all others, which stand first and between it and its one near copy.
    passage, rows = prose(random.Random(8), 100).split(), []
    for i in range(250):
        own = [f"{i}-{n}" for n in range(13)]
        rows += [(i, " ".join(passage + own)), (250 + i, " ".join(passage + own[:3] + [f"new-{w}" for w in own[3:]]))]
    got = text_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in got} == brute_groups(rows, 5, 80)
    assert sum(x.kept for x in got) == 250


def test_near_copies_of_an_empty_table(spark):
    assert text_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# ---------------------------------------------------------------- toxicity


def test_toxicity_is_learned_from_document_labels(spark):
    r = random.Random(4)
    rude = ["blorp", "snark", "grunk"]  # invented insults

    def document(i, toxic):
        sentences = [prose(r, r.randint(3, 12)).replace("\n", " ").replace(".", "") for _ in range(r.randint(1, 15))]
        if toxic:
            at = r.randrange(len(sentences))
            sentences[at] += f" {r.choice(rude)}, {r.choice(WORDS)}"
        return i, ". ".join(sentences), int(toxic)

    rows = [document(i, i % 6 == 0) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.where("doc_id < 600"))
    scored = df.where("doc_id >= 600").select("toxic", toxicity.chance(F.col("text"), model).alias("p")).collect()
    assert sum((x.p >= 0.3) == (x.toxic == 1) for x in scored) >= 0.97 * len(scored)

    text = f"good day. you {rude[0]} there. good night"
    found = toxicity.offending_sentences(spark.createDataFrame([(1, text), (2, None), (3, "good day")], "doc_id long, text string"), model).collect()
    assert [(x.doc_id, text[x.start : x.end]) for x in found] == [(1, f"you {rude[0]} there")]
    odd = toxicity.score_texts(model, [None, "", "...", "x" * 3_000_000])
    assert ((0 <= odd) & (odd < 0.3)).all()


def test_toxicity_without_examples_scores_all_alike(spark):
    for rows in ([], [(1, "a b", 0), (2, "c d", 0)], [(1, None, 1), (2, "x", None)]):
        model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
        assert len(set(toxicity.score_texts(model, ["a b", "c", None]).tolist())) == 1


# ---------------------------------------------------------------- pseudonyms

KEY = b"made up for the test"


@pytest.mark.parametrize("size", [1, 2, 7, 1000, 4097])
def test_permutation_is_one_to_one(size):
    assert sorted(pseudonyms.permute(i, size, KEY, "x") for i in range(size)) == list(range(size))


@pytest.mark.parametrize(
    "kind, values, form",
    [
        # All values are invented or published as examples.
        ("card", ["4111 1111 1111 1111", "4111111111111111", "3782-822463-10005"], r"[\d -]+"),
        ("iban", ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"], r"[A-Z]{2}\d{2}[ A-Z\d]+"),
        ("ssn", ["123-45-6789", "899-99-9999", "001-01-0001"], r"\d{3}-\d{2}-\d{4}"),
        ("phone", ["+1 (017) 555-7713", "(555) 123-4567"], r"[+\d() -]+"),
        ("ip", ["233.254.104.120", "1.2.3.4"], r"\d+\.\d+\.\d+\.\d+"),
        ("date", ["1987-03-12", "12/03/1987", "31.12.1999", "12/25/2001"], r"[\d./-]+"),
        ("email", ["an.example+x@mail.example.com"], r"[a-z.+]+@mail\.example\.com"),
    ],
)
def test_pseudonyms_are_valid_values_of_the_same_form(kind, values, form):
    for value in values:
        text = f"Before {value}, after."
        hidden = pseudonyms.pseudonymise_text(text, KEY)
        assert value not in hidden
        new = hidden.removeprefix("Before ").removesuffix(", after.")
        assert re.fullmatch(form, new) and (kind == "ip" or [c.isdigit() for c in new] == [c.isdigit() for c in value] or kind in ("iban", "email"))
        # A valid value is changed again, an invalid one would stay.
        assert pseudonyms.pseudonym(kind, new, KEY) != new
        assert pseudonyms.pseudonymise_text(f"{value} and {value}", KEY) == f"{new} and {new}"
        assert pseudonyms.pseudonymise_text(text, b"another key") != hidden


def test_long_values_are_changed_all_over():
    r = random.Random(7)
    for size in (1000, 8000, 1_000_000):
        value = "".join(r.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(size))  # made up for the test
        for text in (f'token = "{value}"', f"{value}@example.com", "".join(r.choice("0123456789abcdef") for _ in range(size))):
            hidden = pseudonyms.pseudonymise_text(text, KEY)
            same = [a == b for a, b in zip(text, hidden)]
            assert len(hidden) == len(text) and all(sum(same[at : at + 250]) < 100 for at in range(20, size - 250, 250))


@pytest.mark.parametrize("length", [1, 2, 3])
def test_characters_are_permuted_one_to_one(length):
    texts = ["".join(t) for t in product("abcdefghijklmnopqrstuvwxyz", repeat=length)]
    assert sorted(pseudonyms._characters(t, KEY, "x") for t in texts) == texts


def test_no_two_dates_share_a_pseudonym():
    days = [date(1900, 1, 1) + timedelta(n) for n in range(0, 73_049)]
    written = {d.strftime(form) for d in days for form in ("%d/%m/%Y", "%m/%d/%Y") if d.day > 12 or form == "%d/%m/%Y"}
    assert len({pseudonyms._date(w, KEY) for w in written}) == len(written)


def test_text_without_valid_values_is_unchanged(spark):
    texts = ["4111111111111112", "300.1.1.1", "1987-02-30", "000-12-3456", "Version 1.2.3", "In 2020, 100 000 people", "", None, "@", "a@b"]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    got = pseudonyms.pseudonymise(df, "key").orderBy("doc_id").collect()
    assert [r.text for r in got] == texts and {r.kind for r in got} == {"kept"}


# ---------------------------------------------------------------- pages


@pytest.fixture(scope="module")
def model():
    return extraction.train(labelled_pages(400), rounds=120)


def test_unseen_pages_are_labelled_well(model):
    wrong = total = 0
    for html in labelled_pages(100, seed=99):
        blocks = extraction.blocks_of(html)
        wanted = [MARK in b.text for b in blocks]
        for b in blocks:
            b.text = b.text.replace(MARK, "")
        wrong += sum(a != b for a, b in zip(wanted, model.label(blocks)))
        total += len(blocks)
    assert wrong <= 0.02 * total


def test_main_text_of_a_page(spark, model):
    html = """<html><head><title>No</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
      <script>var t="</p>";</script><div class="cookie-notice">We use cookies.</div>
      <article><h1>A &amp; B</h1><p>First   line<br>goes&nbsp;on <b>here</b>.</p><!-- <p>no</p> --><p>Second line is &lt;long&gt; enough.</p></article>
      <section id="comments"><h3>Comments</h3><div class="comment"><p>I disagree with all of this.</p></div></section>
      <footer>&copy; 2024 Somebody</footer></body></html>"""
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<p>Cut off in a tag <a hre"), (5, "u", "<" * 5000)]
    got = {r.page_id: r for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()}
    assert got[1].text == "A & B\nFirst line goes on here.\nSecond line is <long> enough."
    assert got[2].text == got[3].text == "" and all(r.n_chars == len(r.text) for r in got.values()) and len(got) == 5


@pytest.mark.parametrize(
    "skipped",
    [
        '<svg class="x>y" />', "<svg/>", "<svg-icon></svg-icon>", "<title-bar></title-bar>", "<select-menu open></select-menu>",
        """<img alt='It's nice' src=x>""", '<img alt="a > b" title=">">', "<br '>", "<!-->", "<!--->", "<!-- > -->", "<!-- no --!>", '<a b = "c>d"></a>',
        "<svg><path d='m0'/><text>no</text></svg>", "<script>no</script >", "<select/><option>no</select>", "<style>no</style x>",
    ],
)
def test_text_after_skipped_and_custom_elements_stays(skipped):
    found = extraction.blocks_of(f"<p>one</p>{skipped}<p>two {skipped} three</p><svg><g/></svg><p>four</p><p>It's \"five\"</p>")
    assert " ".join(b.text for b in found) == "one two three four It's \"five\""
    assert all("leaf:p" in b.context for b in found)


def test_viterbi_finds_the_best_labelling(model):
    blocks = [b for html in labelled_pages(5, seed=5) for b in extraction.blocks_of(html)][:9]
    own = [model.weigh(b.context) + model.weigh(extraction._text_features(b.text, b.linked)) for b in blocks]

    def total(labels):
        return sum(w for w, l in zip(own, labels) if l) + sum(model.follows[a, b] for a, b in zip(labels, labels[1:]))

    best = max((tuple(n >> i & 1 for i in range(len(blocks))) for n in range(1 << len(blocks))), key=total)
    assert np.isclose(total(tuple(map(int, model.label(blocks)))), total(best))
