"""Corpus operators on small tables, against brute force and on odd rows.

All texts, labels and identifiers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmine.llm import mixing, near_duplicates, quality_classifier, quality_rules, repeated_passages, sharding, toxicity
from cohortmine.llm.decontamination import contaminated_documents, drop_contaminated
from cohortmine.llm.fm_index import FMIndex
from cohortmine.llm.personal_data import find_formats, find_personal_data
from cohortmine.llm.web_archives import index_archives, merge_runs, write_archives
from cohortmine.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string"
VOCABULARY = [f"{a}{b}" for a in "ka lo mi ne ru sa ti vo".split() for b in "ban del fir gos hum".split()]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Originals, exact and near copies, a shared passage, and odd texts."""
    rng = random.Random(1)
    originals = [prose(rng, rng.randrange(60, 200)) for _ in range(12)]
    near = [" ".join("changed" if i == 30 else w for i, w in enumerate(t.split())) for t in originals[:6]]
    passage = prose(rng, 40)
    shared = [f"{prose(rng, 50)} {passage}\n{prose(rng, 50)}" for _ in range(5)]
    odd = [None, "", " \n\t", "one", "two words", "ß é x", "echo " * 300, prose(rng, 30_000)]
    return originals + near + originals[:4] + shared + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "xx", [None, "a", "b"][i % 3], "clash", "clash") for i, t in enumerate(texts)]
    rows += [(None, "no id here", None, None, None, None), rows[5], rows[5]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(1, len(words)))))


def test_near_duplicates_match_brute_force(docs, texts):
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect() if r.doc_id is not None]
    near = [(a, b) for a, s in enumerate(rows) for b, t in enumerate(rows) if a != b and len(s[1] & t[1]) >= 0.8 * len(s[1] | t[1])]
    links = Counter(rows[a][0] for a, _ in near)
    group = {i: i for i, _ in rows}
    for _ in rows:
        for a, b in near:
            group[rows[a][0]] = min(group[rows[a][0]], group[rows[b][0]])
    repeats = Counter(i for i, _ in rows)
    found = near_duplicates.similarity_classes(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is None:
            assert (row.class_id, row.n_links) == (None, 0)
        else:
            assert (row.class_id, row.n_links) == (group[row.doc_id], links[row.doc_id] // repeats[row.doc_id])


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    words = prose(random.Random(2), 300).split()
    rows = [(i, " ".join(words[:i] + ["other"] + words[i + 1 :])) for i in range(30)]
    found = near_duplicates.similarity_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 29)}


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_passages_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 30_000)
    given = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    first: dict = {}
    for doc_id, words in given:
        for i in range(len(words) - 12) if doc_id is not None else ():
            key = tuple(words[i : i + 13])
            first[key] = min(first.get(key, doc_id), doc_id)
    expected = Counter()
    for doc_id, words in given:
        keep = [True] * len(words)
        for i in range(len(words) - 12) if doc_id is not None else ():
            if first[tuple(words[i : i + 13])] < doc_id:
                keep[i : i + 13] = [False] * 13
        expected[doc_id, len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep) if k).decode()] += 1
    assert Counter(map(tuple, repeated_passages.remove_repeated_passages(docs).collect())) == expected


def test_index_counts_every_passage():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(1, 4, 400), 0)
    index = FMIndex(text, 3)
    for length in (1, 3, 7, 13):
        passage = text[50 : 50 + length]
        low, high = np.array([0]), np.array([len(text)])
        for code in passage[::-1]:
            low, high = index.extend(low, high, np.array([code]))
        places = [i for i in range(len(text) - length) if np.array_equal(text[i : i + length], passage)]
        assert sorted(index.places[low[0] : high[0]]) == places


def test_shards_are_exact_and_repeatable(docs, empty):
    found = sharding.shuffle_into_shards(docs, 4).collect()
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and sum(sizes.values()) == docs.count()
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in docs.collect())
    again = {(r.doc_id, r.shard, r.slot) for r in sharding.shuffle_into_shards(docs.repartition(5), 4).collect() if r.doc_id != 5}
    assert again == {(r.doc_id, r.shard, r.slot) for r in found if r.doc_id != 5}
    assert sharding.shuffle_into_shards(empty).count() == 0


def test_copies_are_shuffled_independently(spark):
    twice = spark.range(2000).selectExpr("id AS doc_id", "'same' AS text", "explode(array(0, 0)) AS n")
    found = sharding.shuffle_into_shards(twice, 4)
    together = found.groupBy("doc_id").agg(F.countDistinct("shard").alias("shards")).where("shards = 1").count()
    assert 400 < together < 600  # a quarter of the pairs, by chance
    again = sharding.shuffle_into_shards(twice.repartition(7), 4)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, found.collect()))


def test_hypergeometric_draws_have_the_right_mean_and_bounds():
    rng = np.random.default_rng(4)
    draws = [sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    assert sharding.draw_hypergeometric(rng, 5, 0, 5) == 5 and sharding.draw_hypergeometric(rng, 0, 5, 3) == 0
    assert sharding.communication_matrix([3, 0, 5], [4, 4], 1)[1] == [0, 0]


def test_mix_meets_its_targets(docs, empty):
    mixed = mixing.mix_sources(docs, mixing.word_count(), mixing.plain_text_share()).collect()
    assert len(mixed) == docs.count() and max(r.times for r in mixed) <= 2
    sources = {r.source: (r.source_size, r.target) for r in mixed}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * sum(s for s, _ in sources.values()))
    for source, (size, target) in sources.items():
        own = [r for r in mixed if r.source == source]
        assert sum(r.size for r in own) == size and target <= 2 * size + 1e-6
        assert abs(sum(r.times * r.size for r in own) - target) <= max(r.size for r in own)
    assert mixing.resample_documents(docs).columns == docs.columns
    assert mixing.resample_documents(empty).count() == 0


def test_rule_features_match_brute_force(docs, empty):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in quality_rules.judge_quality(docs).collect():
        text = texts[row.doc_id]
        words = text.encode().split()
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert row.word_chars == sum(len(w.decode()) for w in words)
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality_rules.judge_quality(empty).count() == 0


def test_reparameterised_questions_are_found(spark, docs, empty):
    ask = "a train travels {} km in {} hours from {} to {} and then comes back in {} hours how fast was it on average"
    items = spark.createDataFrame([(1, ask.format(120, 3, "Paris", "Rome", 4)), (2, None), (3, "too short")], "item_id long, text string")
    rows = [
        (1, "well " + ask.format("1,250", 7, "Oslo", "Bonn", 9)),
        (2, ask.format(250, 7, "Oslo", "Bonn", 7)),  # two different values became one
        (3, ask.format(120, 3, "Paris", "Rome", 4).replace(" ", " , ")),
        (4, "a train travels far"),
        (5, None),
    ]
    given = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in contaminated_documents(given, items).collect()} == {1}
    assert {r.doc_id for r in drop_contaminated(given, items).collect()} == {2, 3, 4, 5}
    assert drop_contaminated(docs, items).count() == docs.count() and drop_contaminated(empty, items).count() == 0
    assert contaminated_documents(docs, items.limit(0)).count() == 0


def test_questions_full_of_numbers_and_short_questions_are_found(spark):
    mean = "What is the mean of {}, {}, {}, {} and {} to the nearest whole number?"
    asked = [(1, mean.format(12, 15, 18, 21, 24)), (2, "What is the capital of France?"), (3, "7 + 8?"), (4, "1 2 3 4 5 6 7 8 9 10 11 12 13 14")]
    rows = [
        (1, "Try this. " + mean.format(12, 15, 18, 21, 24)),
        (2, mean.format(3, 5, 8, 9, 11)),
        (3, "Quiz: what is the capital of France? Paris."),
        (4, "what is the capital"),
        (5, "so 7 + 8 it is"),
        (6, "so 7 + 9 it is"),
        (7, " ".join(map(str, range(20, 60)))),
    ]
    items = spark.createDataFrame(asked, "item_id long, text string")
    found = contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (3, 2), (5, 3)}


def test_questions_with_renamed_people_are_found(spark):
    ask = "{0} buys 12 pens. {0} gives 4 pens to {1}. {2} many pens does {0} have now?"
    items = spark.createDataFrame([(1, ask.format("Maria", "Jonas", "How"))], "item_id long, text string")
    rows = [
        (1, "How To Count. " + ask.format("Clara", "Peter", "How")),
        (2, ask.format("Maria", "Jonas", "How").lower()),
        (3, ask.format("Clara", "Clara", "How")),  # two people became one
        (4, "Clara buys 12 pens. Then Clara goes home."),
    ]
    found = contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {r.doc_id for r in found.collect()} == {1}


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(5)
    x = rng.random((3000, 4))
    y = ((x[:, 0] > 0.5) == (x[:, 2] > 0.3)).astype(float)
    trees = quality_classifier.fit_trees(x[:2000], y[:2000])
    assert ((trees.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    assert quality_classifier.fit_trees(x[:0], y[:0]).predict(x[:2]).tolist() == [0.5, 0.5]


@pytest.mark.parametrize("score", [quality_classifier.score_quality, toxicity.score_toxicity])
def test_every_row_gets_a_score(spark, docs, empty, score):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(20)] + [(21, None, None)], "doc_id long, quality int, toxic int")
    scored = score(docs, labels).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.5}
    assert score(empty, labels).count() == 0


def test_held_out_accuracy(spark, data_root):
    for job, label, least in ((quality_classifier.document_quality_scores, "quality", 0.9), (toxicity.document_toxicity_scores, "toxic", 0.95)):
        labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
        scored = job(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
        assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] > least


def test_misspelled_terms():
    automaton = toxicity.TermAutomaton(["idiot", "scum"], ["achlich"])
    words = "idiot idi0t idiott idot scum scam achlichen idxxt hello".split()
    kinds = ["exact", "misspelled", "misspelled", "misspelled", "exact", None, "stems", None, None]
    assert [automaton.match(w) for w in words] == kinds


def test_terms_misspelled_at_the_front():
    automaton = toxicity.TermAutomaton(["idiot", "moron"], [], frozenset({"oron"}))
    words = "ldiot 1diot xidiot diot oron ldiut".split()
    assert [automaton.match(w) for w in words] == ["misspelled"] * 4 + [None] * 2
    assert toxicity._WORD.findall("you 1diot, @diot 123 *x*") == ["you", "1diot", "@diot", "*x*"]


def test_personal_data(spark, docs, empty):
    text = "x a.b@c-d.org, 10.0.0.255; 10.0.0.256; 4111 1111 1111 1111; 4111 1111 1111 1112; +1 (555) 123-4567 a@b"
    kinds = [(kind, text[i:j]) for kind, i, j in find_formats(text)]
    card = ("card", "4111 1111 1111 1111")
    assert kinds == [("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), card, ("phone", "+1 (555) 123-4567")]
    assert find_formats("0" * 5000 + ".1.2.3") == [("ip", 0, 5006)]
    rows = [(i, f'text {i} secret key = "{hashlib.sha1(str(i).encode()).hexdigest()}" end') for i in range(9)]
    rows.append((9, 'other secret key = "short7x" end'))
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[9].spans == "secret:20:27" and all(r.n_found == 1 for r in found.values())
    assert find_personal_data(docs).count() == docs.count() and find_personal_data(empty).count() == 0


def test_archives_round_trip(spark, scratch):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    rows = [(1, "http://b.org/x", page), (2, "http://a.org", page), (3, None, "short"), (4, "http://a.org", "short"), (5, "http://a.org\r\n", None), (1, "http://b.org/x", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/archives")
    found = index_archives(spark, f"{scratch}/archives").collect()
    html = {i: (h or "").encode() for i, _, h in rows}
    assert Counter(r.page_id for r in found) == Counter(r[0] for r in rows)
    assert all((r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha256(html[r.page_id]).hexdigest()) for r in found)
    assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {2: 1}
    assert [(r.url_key, r.date) for r in found] == sorted((r.url_key, r.date) for r in found)
    write_archives(pages.limit(0), f"{scratch}/no-archives")
    assert index_archives(spark, f"{scratch}/no-archives").count() == 0


def test_merging_runs():
    rng = random.Random(6)
    for k in range(8):
        runs = [sorted((rng.randrange(9), i) for _ in range(rng.randrange(6))) for i in range(k)]
        assert list(merge_runs(runs, lambda row: row[:1])) == sorted(row for run in runs for row in run)
