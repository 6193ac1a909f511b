"""Corpus operators on small made-up texts, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clinistar.llm import fingerprints, hamming_search, jaccard_join, language_id, mixing, repeats, secrets, sentencepiece_codec, toxicity
from clinistar.llm.piece_model import default_model
from clinistar.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, key string, block int, value string"


def _texts(seed: int = 1, count: int = 60) -> list[str | None]:
    """Random sentences, with copies, near copies, shared passages and odd texts."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    new = lambda n: " ".join(draw.choices(words, k=n))
    shared = new(30)
    texts = [new(draw.randrange(1, 120)) for _ in range(count)]
    texts += [f"{new(10)} {shared} {new(8)}" for _ in range(4)] + texts[:6]
    for text in [t for t in texts[:20] if len(t.split()) > 60]:
        parts = text.split()
        parts[len(parts) // 2] = "changed"
        texts.append("  ".join(parts))
    return [*texts, None, "", " \n\t ", "é 梦 x", "one word", shared + " " + shared]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", "k", 7, "v") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(None, None), (None, "a b"), (None, "a b"), (1, "a b"), (1, "a b"), (1, None), (2, ""), (3, "x" * 5000)]
    return spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], SCHEMA)


def _by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def _shingles(text: str | None) -> set:
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_repeated_passages_match_a_plain_scan(docs):
    seen, expected = set(), {}
    for i, text in enumerate(_texts()):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode())
    found = _by_id(repeats.cut_repeats(docs, block_words=400, group_suffixes=300))
    assert {i: (r.n_words, r.n_removed, r.kept_text) for i, r in found.items()} == expected
    assert all(r.n_removed == sum(s.last - s.first + 1 for s in r.removed) for r in found.values())


def test_near_duplicates_match_all_pairs(docs):
    texts = {}
    for i, t in enumerate(_texts()):
        texts.setdefault(t or "", i)
    sets = {i: _shingles(t) for t, i in texts.items()}
    near = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b) - 1e-9
    pairs = [(a, b) for a, b in combinations(sets, 2) if near(sets[a], sets[b])]
    degree = Counter(x for pair in pairs for x in pair)
    assert pairs
    for options in ({}, {"leaf": 4, "depth": 2}):
        found = _by_id(jaccard_join.near_duplicates(docs, **options))
        assert {i: found[i].n_links for i in sets} == {i: degree[i] for i in sets}
        assert all(found[a].class_id == found[b].class_id for a, b in pairs)
        assert found[64].class_id == 0 and found[64].n_copies == 2
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.class_id for r in found.values()}


def test_one_row_of_each_class_is_kept_without_ids(spark):
    words = [f"w{i}" for i in range(200)]
    text, near = " ".join(words), " ".join([*words[:-1], "end"])
    rows = [(7, text), (None, text), (None, near), (None, "only " + near[::-1]), (None, "only " + near[::-1]), (None, "only " + near[::-1] + " x"), (8, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in jaccard_join.drop_near_duplicates(docs).collect()]
    assert len(kept) == 3 and {(7, text), (8, "other")} < set(kept)


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_encoding_agrees_with_the_reference_library_and_decodes(docs):
    from sentencepiece import SentencePieceProcessor

    reference = SentencePieceProcessor(model_file=default_model())
    rows = sentencepiece_codec.encode_texts(docs, default_model(), check_every=1)
    found = _by_id(sentencepiece_codec.decode_ids(rows, default_model()))
    for i, text in enumerate(_texts()):
        assert found[i].token_ids == (None if text is None else reference.encode(text))
        assert found[i].decoded == text
        assert found[i].parity is (None if text is None else True)


def test_every_text_is_compared_with_the_reference_library(spark, docs, monkeypatch):
    import numpy as np
    import pyarrow as pa
    from sentencepiece import SentencePieceProcessor

    rows = sentencepiece_codec.encode_texts(docs, default_model())
    assert all(r.parity is (None if r.text is None else True) for r in rows.collect())

    reference = SentencePieceProcessor(model_file=default_model())
    texts = ["one two", "a  b ", " ", "", "   x", "two words", "x▁ y▁▁ z"]
    with open(default_model(), "rb") as file:
        codec = sentencepiece_codec.Codec(file.read(), 1)
    ids, bounds, _, parity = codec.encode(pa.array(texts), reference)
    expected = [reference.encode(t) == ids[a:b].tolist() for t, a, b in zip(texts, bounds, bounds[1:], strict=False)]
    assert parity.tolist() == expected and all(expected[:6])
    right = codec.words.encode

    def wrong(words):
        ids, at, same = right(words)
        ids[at[words.index(b" two")]] += 1
        return ids, at, same

    monkeypatch.setattr(codec.words, "encode", wrong)
    parity = codec.encode(pa.array(texts), reference)[3]
    assert np.flatnonzero(~parity[:6]).tolist() == [0, 5]


def test_fingerprints_estimate_likeness_and_merge(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    a = draw.choices(words, k=900)
    b = a[:600] + draw.choices(words, k=300)
    rows = spark.createDataFrame([(1, " ".join(a), " ".join(b)), (2, "", None), (3, "a b", "a b")], "doc_id long, text string, other string")
    rows = fingerprints.add_fingerprint(fingerprints.add_fingerprint(rows), "other", "theirs")
    mine, theirs = F.col("sketch"), F.col("theirs")
    found = _by_id(rows.select("doc_id", fingerprints.resemblance(mine, theirs).alias("near"), fingerprints.containment(mine, theirs).alias("part"), fingerprints.distinct_shingles(mine).alias("n")))
    one, two = _shingles(" ".join(a)), _shingles(" ".join(b))
    assert found[1].near == pytest.approx(len(one & two) / len(one | two), abs=0.13)
    assert found[1].part == pytest.approx(len(one & two) / len(one), abs=0.2)
    assert found[1].n == pytest.approx(len(one), rel=0.3)
    assert (found[2].near, found[2].n, found[3].near, found[3].n) == (1.0, 0.0, 1.0, 1.0)
    parts = rows.select("doc_id", "sketch").union(rows.select("doc_id", "theirs"))
    both = _by_id(fingerprints.merge_fingerprints(parts, ["doc_id"]))
    assert both[1].sketch == rows.where("doc_id = 1").select(fingerprints.merged(mine, theirs)).first()[0]


def test_mixing_meets_its_targets(spark):
    sizes = {("a", "en"): 900, ("a", "fr"): 300, ("b", "en"): 200, ("b", "fr"): 150}
    rows = [(s, l, "t", n) for (s, l), n in sizes.items()]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, n_tokens long")
    rates = {(r.source, r.lang): r.rate for r in mixing.sampling_rates(cells, keep=0.4, power=0.7).collect()}
    for at, groups in ((0, {"a": 1200, "b": 350}), (1, {"en": 1100, "fr": 450})):
        weight = {g: n**0.7 for g, n in groups.items()}
        for g in groups:
            got = sum(sizes[c] * r for c, r in rates.items() if c[at] == g)
            assert got == pytest.approx(0.4 * 1550 * weight[g] / sum(weight.values()), rel=0.02)


def test_mixing_takes_targets_and_reports_what_it_misses(spark):
    draw = random.Random(4)
    sizes = {(s, l, t): draw.randint(500, 900) for s in "abcd" for l in ("en", "fr", None) for t in "xy"}
    cells = spark.createDataFrame([(*c, n) for c, n in sizes.items()], "source string, lang string, topic string, n_tokens long")
    total = sum(sizes.values())
    # Source a has too few tokens for its weight; d isn't named.
    wanted = [("source", "a", 8.0), ("source", "b", 1.0), ("source", "c", 1.0), ("lang", "en", 5.0), ("lang", None, 5.0)]
    targets = spark.createDataFrame(wanted, "margin string, value string, weight double")
    report = {(r.margin, r.value): r for r in mixing.mix_report(mixing.sampling_rates(cells, 0.3, 0.8, targets.where("margin = 'source'"))).collect()}
    held = sum(n for c, n in sizes.items() if c[0] == "a")
    assert report["source", "a"].goal == pytest.approx(min(held, 0.8 * 0.3 * total))
    assert report["source", "b"].goal == pytest.approx(report["source", "c"].goal) and report["source", "d"].goal == 0
    for margin in mixing.MARGINS:
        assert sum(r.goal for r in report.values() if r.margin == margin) == pytest.approx(0.3 * total)
    assert all(r.expected == pytest.approx(r.goal, rel=0.01) for r in report.values())
    # All of source a is needed, but French isn't wanted: that can't be met, and shows.
    report = mixing.mix_report(mixing.sampling_rates(cells, 0.3, 0.8, targets)).collect()
    assert max(abs(r.expected - r.goal) / r.goal for r in report if r.goal) > 0.05


def test_input_columns_named_like_helpers_stay(spark):
    names = ["_id", "_key", "_topic", "_tokens", "_found", "_features", "_raw", "_margin", "_head", "_text", "id", "key", "rate", "c0", "tokens"]
    text = lambda i: f"zurk {i} " * 9 if i % 4 == 0 else " ".join(f"w{i}n{j}" for j in range(9))
    rows = [(*[f"{n}{i}" for n in names], i, text(i), "s", "en") for i in range(80)]
    docs = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names) + ", doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    results = {
        "copies": jaccard_join.drop_near_duplicates(docs),
        "mix": mixing.mix_documents(docs),
        "toxicity": toxicity.fit_toxicity(docs, labels, trees=2).score(docs),
        "secrets": secrets.fit_scanner(docs).redact(docs),
    }
    for operator, found in results.items():
        kept = found.select(*docs.columns).collect()
        assert sorted(map(tuple, kept)) == sorted(map(tuple, rows)), operator


def test_a_rare_label_is_not_sampled_away(spark):
    text = lambda i: f"quiet words {i} " * 5 + "zurkig zurkig " * (i % 400 == 7)
    docs = spark.range(8000).select(F.col("id").alias("doc_id")).toPandas()
    docs["text"] = docs.doc_id.map(text)
    docs = spark.createDataFrame(docs)
    labels = docs.select("doc_id", (F.col("doc_id") % 400 == 7).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels, max_rows=400, trees=3)
    assert model.trees is not None
    found = {r.doc_id for r in model.score(docs).where("toxicity >= 0.5").collect()}
    assert found == {i for i in range(8000) if i % 400 == 7}


def test_secrets_are_found_and_masked(spark):
    """The credentials are made up for the test."""
    rows = []
    for i in range(120):
        value = hashlib.sha1(str(i).encode()).hexdigest()
        line = (f'the token = "{value}" is here', f"mail person{i}.name@mail{i}.example.com today", f"card {10**15 + i} was used", "plain words only")[i % 4]
        rows.append((i, line))
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    scanner = secrets.fit_scanner(docs)
    found = scanner.findings(docs).where("is_secret")
    assert {r.doc_id for r in found.collect()} == set(range(0, 120, 4))
    clean = {r.doc_id: r.text for r in scanner.redact(docs).collect()}
    assert clean[0] == 'the token = "[SECRET]" is here' and clean[None] is None
    assert all(clean[i] == text for i, text in rows if i % 4)


def test_a_rare_secret_is_learned_from_the_whole_corpus(spark):
    """The credentials are made up for the test."""
    value = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f"order {value(i)} of page{i}.example.com was sent") for i in range(4000)]
    rows += [(4000 + i, f'set password = "{value(-1 - i)}" here') for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secrets.fit_scanner(docs).findings(docs).where("is_secret")
    assert {r.doc_id for r in found.collect()} == {4000, 4001, 4002}


def test_secrets_inside_words_and_short_ones(spark):
    """The credentials are made up for the test."""
    forms = {
        "a81f0c22d9e14b7c9f00": "see https://api.example.com/v1?api_key={}&user=bob now",
        "Abc123def456ghi": '{{"password":"{}","user":"bob"}}',
        "s3cretPassw0rd9": "postgres://admin:{}@db.example.com:5432/prod",
        "Tr0ub4dor!x&9Q": "password={}",
        "hunter2024": 'password="{}"',
        "p@ss1": "db_password: {} max10",
    }
    rows = [(i, form.format(value)) for i, (value, form) in enumerate(forms.items())]
    other = ("author: Jane wrote it", "password: required", "card 4000123412341234 was used", "page12345.example.com/index", "time: 12:30 at gate=B7")
    rows += [(100 + i, other[i % 5]) for i in range(100)]
    rows += [(300 + i, f"token={hashlib.sha1(str(i).encode()).hexdigest()[: 6 + i % 30]}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secrets.fit_scanner(docs).redact(docs).collect()}
    for i, (_, form) in enumerate(forms.items()):
        assert clean[i] == form.format("[SECRET]")
    assert all(clean[i] == text for i, text in rows if 100 <= i < 200)


def test_languages_of_texts_kept_apart(spark):
    draw = random.Random(5)
    letters = {"aa": "the and ing tion was her".split(), "bb": "der und ich ung sch ein".split(), "cc": "que los ado ción para est".split()}
    rows = [(i, "".join(draw.choices(letters[lang], k=3)) + " " + " ".join(draw.choices(letters[lang], k=20)), lang) for i in range(120) for lang in letters]
    rows = [(n, text, lang) for n, (_, text, lang) in enumerate(rows)] + [(9000, None, "aa"), (9001, "12 34", "aa"), (9002, "the", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = _by_id(language_id.identify_languages(docs, F.col("doc_id") % 5 != 0))
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:-3])
    assert [found[i].lang_pred for i in (9000, 9001, 9002)] == ["und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_toxicity_on_texts_kept_apart(spark):
    """The insults are invented words."""
    draw = random.Random(6)
    words = [f"{a}{b}{c}" for a in ("ran", "tel", "mog") for b in ("ira", "osu", "ent") for c in ("da", "lo", "ki")]
    text = lambda toxic: " ".join(draw.choices(words, k=40) + [f"zurk{draw.choice(words)}"] * (2 * toxic))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (9, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 5 > 0"), trees=5)
    found = model.score(docs.where("doc_id % 5 = 0 or doc_id is null")).collect()
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in found if r.doc_id is not None) >= 118
    assert all(0 <= r.toxicity <= 1 for r in found)
    empty = toxicity.fit_toxicity(docs, labels.limit(0))
    assert empty.score(docs).agg(F.max("toxicity")).first()[0] == 0


def test_nearest_codes_match_brute_force(spark):
    draw = random.Random(7)
    codes = {i: "".join(draw.choices("01", k=40)) for i in range(300)}
    codes[5] = codes[6] = codes[4]
    table = spark.createDataFrame([*codes.items(), (None, "0" * 40), (999, None)], "vec_id long, code string")
    found = {}
    for r in hamming_search.nearest_codes(table, table.where("vec_id % 20 = 4"), k=5, block_rows=100).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.distance, r.neighbour_id))
    for q in range(4, 300, 20):
        near = sorted((sum(a != b for a, b in zip(codes[q], c, strict=True)), i) for i, c in codes.items() if i != q)[:5]
        assert sorted(found[q]) == [(n + 1, d, i) for n, (d, i) in enumerate(near)]
