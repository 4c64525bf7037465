"""Cases that corpus operators must not stumble over: everyday phrases, apostrophes, time zones and large ids.

All texts here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from cohortmine.llm import repeated_passages, sharding, toxicity, web_archives
from cohortmine.llm.decontamination import contaminated_documents
from cohortmine.llm.personal_data import find_personal_data


def test_everyday_phrases_are_no_benchmark_questions(spark):
    items = ["Yes", "Thank you.", "What do you think?", "Which moon orbits Zarbon?", "Who sang it?"]
    ordinary = "Yes, thank you for the walk number {} by the lake. What do you think of the weather there?"
    rows = [(i, ordinary.format(i)) for i in range(40)]
    rows += [(100, "Quiz night: which moon orbits Zarbon? Nobody knew."), (101, "who sang it?"), (102, "yes")]
    found = contaminated_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100, 3), (101, 4)}


def test_names_of_several_words_are_one_slot(spark):
    ask = "a train travels {} km in {} hours from {} to {} and then comes back in {} hours how fast was it on average"
    items = spark.createDataFrame([(1, ask.format(120, 3, "Paris", "Rome", 4))], "item_id long, text string")
    rows = [(1, ask.format(250, 7, "New York", "Bonn", 9)), (2, ask.format(250, 7, "Oslo", "Rio de Janeiro", 9)), (3, ask.format(250, 7, "Bonn", "Santa Fe City", 9))]
    found = contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {1, 3} <= {r.doc_id for r in found.collect()}


@pytest.mark.parametrize(
    "text,quoted,plain",
    [
        ("That idiot's plan failed and you are an idiot you idiot", 0, 3),
        ('The sign read "idiot" but you are the idiot here, idiot', 1, 2),
        ('"you are such an idiot today" was on the wall', 1, 0),
        ("'don't be an idiot' was on the wall, idiot", 1, 1),
        ("„so ein idiot“ und «quel idiot» und ‘what an idiot’", 3, 0),
        ('an open " mark idiot\nand "another idiot', 0, 2),
        ("he said idiot twice", 1, 0),
    ],
)
def test_quotation_is_judged_per_match(text, quoted, plain):
    text = text.lower()
    words = toxicity._WORD.findall(text)
    hits = [(i, w, "exact") for i, w in enumerate(words) if w == "idiot"]
    counts = dict(zip(toxicity.FEATURES, toxicity._describe(text, words, hits)))
    assert (counts["quoted"], counts["exact"]) == (quoted, plain)


def test_archives_keep_large_ids_and_dates_in_utc(spark, scratch):
    noon = datetime(2020, 3, 8, 7, 30, tzinfo=timezone.utc)
    rows = [(1 << 60, "http://a.org", "x" * 200, noon), ((1 << 60) + 1, "http://a.org", "x" * 200, None), (-5, "http://b.org", None, noon)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    web_archives.write_archives(pages, f"{scratch}/dated")
    web_archives.write_archives(pages.drop("captured_at"), f"{scratch}/undated")
    dated, undated = (web_archives.index_archives(spark, f"{scratch}/{name}").collect() for name in ("dated", "undated"))
    spark.conf.set("spark.sql.session.timeZone", before)
    unknown = web_archives.UNKNOWN_DATE
    assert {r.page_id: r.date for r in dated} == {1 << 60: "2020-03-08T07:30:00Z", (1 << 60) + 1: unknown, -5: "2020-03-08T07:30:00Z"}
    assert [r.page_id for r in undated] == [1 << 60, (1 << 60) + 1, -5] and {r.date for r in undated} == {unknown}
    assert {r.page_id: r.refers_to for r in undated if r.record_type == "revisit"} == {(1 << 60) + 1: 1 << 60}


def test_large_ids_beside_missing_ones(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1 << 60, text), ((1 << 60) + 1, text), (None, text)], "doc_id long, text string")
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: r.n_removed for r in found} == {1 << 60: 0, (1 << 60) + 1: 40, None: 0}


def test_shards_keep_rows_that_differ_only_elsewhere(spark):
    rows = [(1, "same", f"note {i}") for i in range(50)] + [(1, "same", None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, note string")
    first, second = (
        {(r.shard, r.slot): r.note for r in sharding.shuffle_into_shards(docs.repartition(n), 4).collect()} for n in (1, 7)
    )
    assert first == second and len(first) == 53 and set(first.values()) == {r[2] for r in rows}


def test_known_personal_data_leads_to_other_formats(spark):
    """Invented numbers: labels that precede known formats or codes mark what follows them elsewhere."""
    texts = [f"{'abcdefgh'[i % 8]}{i} phone: +1 555 010 {1000 + i}" for i in range(60)]
    texts += [f"{'stuvwxyz'[i % 8]} member no. AB{123456 + i} joined" for i in range(60)]
    texts += ["call phone: 555-010-1234 now", "his member no. 77-x is old", "phone: none", "room no. 12", "in 2019 we met"]
    texts += [f'my password = "{c * 20}{i}x{i}777" ok' for i, c in enumerate("pqrst")] + ['a password = "tulip" b']
    rows = list(enumerate(texts))
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    others = {}
    for i, text in rows[120:]:
        spans = [span.split(":") for span in found[i].spans.split(",") if span]
        others[text] = [(kind, text[int(start) : int(end)]) for kind, start, end in spans]
    assert [others[t] for t in texts[120:125]] == [[("other_phone", "555-010-1234")], [("secret", "77-x")], [], [], []]
    assert others[texts[-1]] == [("secret", "tulip")]
    assert all(found[i].n_phone == 1 and found[i].n_found == 0 for i in range(60))
    assert all(found[i].n_found == 1 for i in range(60, 120))
