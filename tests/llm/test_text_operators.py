"""The text operators against brute force, exact round trips and held-out accuracy, on small tables
that the tests build. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from pixelmill.llm import (
    language, near_copies, nearest, packing, pages, passages, pieces, quality, toxicity)
from pixelmill.operators import components

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(words))


def documents(spark, texts, lang="xx"):
    """A documents table from (id, text) pairs; clashing extra columns ride along."""
    rows = [(i, t, lang, None, None) for i, t in texts]
    return spark.createDataFrame(rows, DOCUMENT).withColumns(
        {"id": F.lit("own"), "key": F.lit(1), "doc": F.lit(2), "line": F.lit(3)})


ODD = [(None, "no id"), (901, None), (902, ""), (903, " \n\t "), (904, "one"), (904, "one"),
       (905, "x" * 5000), (906, "naïve ▁ \U0001f600  two  spaces \n\n end ")]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Packing


def test_fill_window_finds_the_best_sum():
    rng = random.Random(3)
    for _ in range(60):
        counts = Counter(rng.randint(1, 40) for _ in range(rng.randint(1, 9)))
        room = rng.randint(1, 90)
        sums = {0}
        for length in counts.elements():
            sums |= {s + length for s in sums if s + length <= room}
        taken = packing.fill_window(counts, room)
        assert sum(k * n for k, n in taken.items()) == max(sums)
        assert all(n <= counts[k] for k, n in taken.items())


def test_packed_pieces_hold_every_token_once(spark, tokenizer):
    rng = random.Random(4)
    texts = ODD + [(i, sentence(rng, rng.choice([3, 40, 900]))) for i in range(40)]
    texts.append((950, "before <|endoftext|> after"))
    found = packing.packed_pieces(documents(spark, texts), tokenizer).collect()
    exact = Tokenizer.from_file(tokenizer)
    whole = {i: np.array(exact.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
             for i, t in texts}
    places: dict = {}
    covered = Counter()
    for row in found:
        ids = whole[row.doc_id]
        assert row.doc_tokens == len(ids)
        part = ids[row.start:row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(part.tobytes())
        covered[row.doc_id] += row.length
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    copies = Counter(i for i, _ in texts)
    assert covered == {i: len(ids) * copies[i] for i, ids in whole.items()}
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 1024 or end & (end - 1) == 0 and end < 1024


# Pieces


def test_sampled_pieces_decode_to_the_same_text(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, ODD + [(1, "The cat sat on the mat."), (2, "The cat sat on the mat.")])
    encoded = pieces.encode_texts(docs, model, "doc_id", "text")
    back = pieces.decode_texts(encoded, model)
    assert Counter(map(tuple, back.collect())) == Counter(
        map(tuple, docs.select("doc_id", "text").collect()))
    again = pieces.encode_texts(docs.repartition(5), model, "doc_id", "text")
    assert sorted(map(str, encoded.collect())) == sorted(map(str, again.collect()))


def test_pieces_are_drawn_by_their_weight():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        table = pieces.vocabulary(file.read())
    text = "then"
    found = {b: i for i, b in enumerate(table.bytes_of) if i > 258 and b" " not in b[1:]}

    def ways(rest: bytes) -> dict:
        if not rest:
            return {(): 1.0}
        return {(found[rest[:n]], *tail): np.exp(table.weights[found[rest[:n]]]) * w
                for n in range(1, len(rest) + 1) if rest[:n] in found
                for tail, w in ways(rest[n:]).items()}

    expected = ways(b" " + text.encode())
    total = sum(expected.values())
    draws = 20000
    ids, counts = pieces.sample_pieces(
        pa.array([text] * draws), np.arange(draws, dtype=np.uint64), table)
    seen = Counter(map(tuple, np.split(ids.tolist(), np.cumsum(counts)[:-1])))
    for way, weight in expected.items():
        share = weight / total
        assert abs(seen[way] / draws - share) < 5 * np.sqrt(share / draws) + 1e-3


# Language


def test_network_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = language.ByteNetwork.start(["a", "b", "c"], 4, rng)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    steps, labels = rng.integers(97, 103, (7, 5)), rng.integers(0, 3, 5)

    def loss() -> float:
        return -np.log(network.positions(steps)[:, labels, np.arange(5)]).mean()

    for name, gradient in network.gradients(steps, labels).items():
        weight = network.weights[name]
        at = np.unravel_index(np.abs(gradient).argmax(), weight.shape)
        before = weight[at]
        weight[at] = before + 1e-2
        high = loss()
        weight[at] = before - 1e-2
        low = loss()
        weight[at] = before
        assert abs((high - low) / 2e-2 - gradient[at]) < 1e-2 * abs(gradient[at]) + 1e-4


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 30, "abcdefg" if i % 2 else "nopqrst"), "one" if i % 2 else "two",
             "s", 1) for i in range(300)]
    rows += [(i, t, None, None, None) for i, t in ODD]
    found = language.identify_languages(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert len(found) == len(rows)
    truth = {r[0]: r[2] for r in rows}
    held = [r for r in found if r.held_out and truth[r.doc_id]]
    assert len(held) > 30
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97
    assert {r.lang_pred for r in found if r.doc_id in (901, 902, 903)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found)


# Toxicity


def test_toxic_words_are_learned_from_document_labels(spark):
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(400):
        parts = [sentence(rng, 8) + "." for _ in range(rng.randint(1, 8))]
        bad = i % 4 == 0
        if bad:
            parts.insert(rng.randint(0, len(parts)), f"you zzgrob{rng.choice(['', 'en', 'ish'])} all.")
        texts.append((i, " ".join(parts)))
        labels.append((i, 1, int(bad)))
    table = spark.createDataFrame([*labels, (None, None, None), (5, 1, None)],
                                  "doc_id long, quality int, toxic int")
    found = toxicity.rate_toxicity(documents(spark, texts + ODD), table).collect()
    assert len(found) == len(texts) + len(ODD)
    by_id = {r.doc_id: r for r in found}
    words = dict(texts)
    for i, _, bad in labels:
        assert by_id[i].predicted == bad, i
        if bad:
            parts = re.findall(r"[^.]+\.", words[i])
            assert [n for n, s in enumerate(parts) if "zzgrob" in s] == by_id[i].offending
    assert by_id[901].score == by_id[902].score == 0


# Nearest vectors


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(60)]
    rows += [(1020, []), (1021, [2.0])]
    odd = [(None, [1.0] * 6), (1000, None), (1040, [1.0, None] * 3),
           (1060, [float("nan")] * 6), (1080, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    found = nearest.top_matches(table, F.col("vec_id") % 20 == 0, 20, "vec_id", "embedding")
    by_query: dict = {}
    for r in found.collect():
        by_query.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(64 * np.array(v + [0.0] * (6 - len(v)), np.float32).astype(float))
             for i, v in rows}
    assert set(by_query) == {i for i in whole if i % 20 == 0}
    for query, got in by_query.items():
        scores = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:20]
        assert sorted(got) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]


# Near copies and components


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    edges = path + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 4), (None, 1)]
    found = components.connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    roots = {r.node: r.root for r in found}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(8)
    shared, own, other = (rng.integers(1, 2**62, n).astype(np.uint64) for n in (60, 20, 20))
    rows = np.repeat([0, 1], 80)
    elements = np.concatenate([shared, own, shared, other])
    part = rng.uniform(0.2, 1, 160)
    ranks = near_copies.dart_signatures(rows, elements, 2, 4096, part)
    low = np.minimum(part[:60], part[80:140]).sum()
    true = low / (part.sum() - low)
    assert abs((ranks[0] == ranks[1]).mean() - true) < 0.04


def test_near_copies_share_a_class(spark):
    rng = random.Random(9)
    base = sentence(rng, 200)
    words = base.split()
    near = " ".join(["changed", *words[1:]])
    far = " ".join(w if i % 8 else "other" for i, w in enumerate(words))
    texts = [(10, base), (4, base.upper()), (7, near), (8, far), (9, sentence(rng, 200)),
             (20, "a b"), (21, "a b"), (22, "a c"), *ODD]
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_copies.near_copy_classes(
        documents(spark, texts)).collect()}
    assert found[10] == found[4] == found[7] == (4, 3)
    assert found[8] == (8, 1) and found[9] == (9, 1)
    assert found[20] == found[21] == (20, 2) and found[22] == (22, 1)
    assert found[902][0] == found[903][0] == 901
    assert found[None] == (None, None)
    left = near_copies.without_near_copies(documents(spark, texts)).select("doc_id").collect()
    assert Counter(r.doc_id for r in left) == Counter(
        [4, 8, 9, 20, 22, 901, 904, 905, 906, None])


# Lines


# Passages


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(11)
    passage = sentence(rng, 80).split()
    altered = [w if i != 40 else "changed" for i, w in enumerate(passage)]
    one, two, three = (sentence(rng, 60) for _ in range(3))
    texts = [(1, f"{one} {' '.join(passage)}"), (2, f"{' '.join(altered)} {two}"),
             (3, three), (4, " ".join(passage[:30]) + " " + sentence(rng, 60)), *ODD]
    docs = documents(spark, texts)
    found = [tuple(r) for r in passages.repeated_passages(docs).collect()]
    assert found == [(2, 0, 80, 1, 60, 140, 79)]
    left = {r.doc_id: r.text for r in passages.without_repeated_passages(docs).collect()}
    assert left == dict(texts) | {2: two}


def test_passages_put_together_from_older_parts_are_found(spark):
    rng = random.Random(19)
    texts = []
    for i in range(0, 80, 4):
        one, two = sentence(rng, 30), sentence(rng, 30)
        texts += [(i, f"{one} {sentence(rng, 30)}"), (i + 1, f"{sentence(rng, 30)} {two}"),
                  (i + 2, f"{sentence(rng, 20)} {one} {two}"), (i + 3, f"{one} {two} {sentence(rng, 20)}")]
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc, r.start, r.end, r.source, r.source_start) for r in found) == [
        (i + 3, 0, 60, i + 2, 20) for i in range(0, 80, 4)]


def test_chain_takes_the_best_ordered_blocks():
    x, y, n = (np.array(v) for v in ([0, 20, 40, 60], [0, 21, 500, 61], [15, 15, 15, 15]))
    assert passages.chain_blocks(x, y, n)[0] == [0, 1, 3]


# Pages


def test_main_text_leaves_out_what_is_no_article(spark):
    rng = random.Random(12)

    def page(body: str, side: str = "Always the same words") -> str:
        return (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav>menu</nav>"
                f"<div class='x1'><p>{side}</p></div><article><h1>A &amp; B</h1>{body}</article>"
                "<div class='user-comments'><p>first!</p></div><footer>end</footer></body></html>")

    rows = [(i, f"http://a.example/{i}", page(f"<p>{sentence(rng, 9)}<br>x\n y<p>{i}</p>"))
            for i in range(20)]
    rows += [(30, "http://b.example/", page("<p>once</p>")), (31, None, None), (32, "x", ""),
             (33, "http://b.example/", "<p>open &lt;b&gt; <b>bold")]
    found = {r.page_id: r.text for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(20):
        first = re.search(r"</h1><p>(.*)<br>", rows[i][2])[1]
        assert found[i] == f"A & B\n{first} x y\n{i}"
    # One page of a site cannot show that its side text never changes.
    assert found[30] == "Always the same words\nA & B\nonce"
    assert found[31] == found[32] == ""
    assert found[33] == "open <b> bold"


def test_main_text_of_a_site_with_unusual_markup(spark):
    """Sites made up for the test: each wraps the same parts in another way."""
    rng = random.Random(21)
    wraps = {
        "form": "<html><head><title>t</title></head><body><form id='f'>{}<input></form></body></html>",
        "head": "<html><head><title>t</title><body>{}</body></html>",
        "plain": "{}",
    }
    parts = ("<div class='k3'><a href='/'>Home</a> <a href='/a'>About</a></div><main>"
             "<div class='k4'>We changed our terms.</div>"
             "<article><div class='entry-header'><h1>Report</h1></div>"
             "<p class='search-term'>{0}</p><p>{1}<script>var a;</script> end</p>"
             "<div class='share-buttons'>Post it</div>"
             "<section id='responses'><p>{2}</p></section></article></main>"
             "<form><p>Write to us</p><label>Name</label><input></form>")
    rows, wanted = [], {}
    for site, wrap in wraps.items():
        for i in range(20):
            a, b, c = (sentence(rng, 8) for _ in range(3))
            rows.append((len(rows), f"http://{site}.example/{i}", wrap.format(parts.format(a, b, c))))
            wanted[rows[-1][0]] = f"Report\n{a}\n{b} end"
    found = {r.page_id: r.text for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == wanted


def test_importance_is_the_entropy_over_distinct_pages(spark):
    menus = ["a"] * 6 + ["b"] * 3 + ["c"]
    rows = [("h", f"<div>{menu}</div><div class=ad>{copy}</div><article><p>{i}</p></article>")
            for i, menu in enumerate(menus) for copy in range(1 + 4 * (i == 9))]
    row, = pages.path_importance(spark.createDataFrame(rows, "host string, html string")).collect()
    shares = np.array([0.6, 0.3, 0.1])
    assert row.pages == 10
    assert row.importance == pytest.approx(-(shares * np.log(shares)).sum() / np.log(10))


def test_varied_text_stays_beside_text_that_repeats(spark):
    rows = [(i, "http://a.example/", f"<body>Skip to content<div class='z'>Same<p>News {i}</p></div>")
            for i in range(12)]
    found = pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"News {i}" for i in range(12)}


def test_deeply_nested_page_is_read_in_one_pass():
    assert pages.main_text("<div>" * 50_000 + "x</p></i>" * 1000, set()) == "x" * 1000


# Quality


def brute_measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    places = {i + k for i in range(len(words) - 2) for k in range(3)
              if runs[tuple(words[i:i + 3])] > 1}
    full = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(full) - len(set(full)), len(places))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(13)
    texts = [(i, "".join(rng.choices("ab#& \n\té", k=rng.randint(0, 200)))) for i in range(80)]
    measured = quality.text_measures(documents(spark, texts + ODD)).select(
        "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert all(tuple(r)[1:] == brute_measures(r.text) for r in measured)


def test_binomial_bound_is_exact(spark):
    from math import comb

    cases = [(k, n) for n in (50, 400, 900) for k in range(0, 12, 2)]
    table = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", quality.rejection_is_rare(F.col("k"), F.col("n"), 0.02, 0.05).alias("rare"))
    for k, n, rare in table.collect():
        chance = sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
        assert rare == (chance <= 0.05)


def test_only_proven_rules_reject(spark):
    rng = random.Random(14)
    texts = [(i, sentence(rng, 60)) for i in range(2000, 3000)]
    texts += [(i, sentence(rng, 60).replace(" ", "### ")) for i in range(3000, 3200)]
    labels = spark.createDataFrame([(i, int(i < 3000)) for i, _ in texts],
                                   "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_documents(
        documents(spark, texts + ODD), labels).collect()}
    assert all(kept[i] == (i < 3000) for i, _ in texts)
    assert not kept[901] and not kept[902]
    # Without labels nothing is proven, so only the base checks reject.
    assert all(r.kept for r in quality.judge_documents(
        documents(spark, texts), labels.limit(0)).collect())


# The whole preparation


def test_nearest_of_empty_vectors_only(spark):
    table = spark.createDataFrame([(0, []), (1, []), (2, [])], "vec_id long, embedding array<float>")
    found = nearest.top_matches(table, F.col("vec_id") == 0, 5, "vec_id", "embedding").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 0), (0, 2, 2, 0)]
