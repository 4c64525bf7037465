"""Personal data: fixed formats, and identifiers found by the company they keep.

E-mail addresses, IP addresses, payment cards and phone numbers have formats of their
own.  Other identifiers are found by bootstrapping.  The seeds are these sure finds and
strings that are certainly identifiers: long ones that mix letters with digits, and codes
such as AB123456.  The one to three words before a string are its patterns, and patterns and
strings score each other in rounds over their graph.  What follows a high-scoring pattern is
an identifier: a phone number without a country code, or a short password.

Strings compared this way hold a digit or follow a colon, an equals sign or a number sign.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.rows import broadcast_if_small
from cohortmine.llm.words import pieces
from cohortmine.session import materialize
from cohortmine.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# Share of a pattern's strings that must be identifiers, and how many it must have.
MIN_CONFIDENCE = 0.7
MIN_SUPPORT = 3
SEED_LENGTH = 20
# Words in the longest pattern.
CONTEXT = 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match can't start inside a run of digits, as it would have started before it.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Where a string to compare is noticed: at a digit, or at a letter right after a label's mark.
_NOTICED = re.compile(r"""[0-9]|(?<=[:=#])[\s"'`(<\[]*+[^\W\d_]""")
# A string goes on to its last letter or digit; numbers may be written in groups.
_TOKEN = re.compile(r"[\w+/.-]*\w")
_NUMBER = re.compile(r"[0-9]+(?:[\x20().-]{1,2}[0-9]+)*")
_CODE = re.compile(r"[A-Z]{2,4}-?[0-9]{5,}")
# A single word is a pattern only as a label.
_LABEL = re.compile(r"""[:=#]["'`(<\[\s]*$""")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address, found from its ``@`` outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def find_formats(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all data with a format of its own, by kind, then start."""
    spans = [("email", *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    # Parts may have any number of leading zeros.
    parts = ((m, [p.lstrip("0") for p in m[0].split(".")]) for m in _IP.finditer(text))
    spans += [("ip", *m.span()) for m, own in parts if all(len(p) < 4 and int(p or 0) < 256 for p in own)]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _patterns(text: str, start: int) -> list[str]:
    """The last one to three words before ``start``, each time with all that stands between them."""
    found, at = [], start
    for n_words in range(1, CONTEXT + 1):
        while at and not text[at - 1].isalnum():
            at -= 1
        if not at:
            break
        while at and text[at - 1].isalnum():
            at -= 1
        if n_words > 1 or _LABEL.search(text[at:start]):
            found.append(" ".join(text[at:start].lower().split()))
    return found


def _is_seed(string: str) -> bool:
    letters = sum(c.isalpha() for c in string)
    return bool(_CODE.fullmatch(string)) or (len(string) >= SEED_LENGTH and 0 < letters < len(string) - 3)


def _strings(text: str, known: list[tuple[str, int, int]]) -> Iterator[dict]:
    """All strings to compare, each with its patterns; those of a known kind are seeds and have no place."""
    for kind, start, end in known:
        yield {"patterns": _patterns(text, start), "string": text[start:end], "kind": kind, "start": None, "end": None}
    taken = sorted((start, end) for _, start, end in known)
    at = passed = 0
    for noticed in _NOTICED.finditer(text):
        start = noticed.end() - 1
        if start < at:
            continue
        end = _TOKEN.match(text, start).end()
        while start > at and (text[start - 1].isalnum() or text[start - 1] in "_+/.-"):
            start -= 1
        number = _NUMBER.match(text, start)
        at = end = max(end, number.end() if number else 0)
        while passed < len(taken) and taken[passed][1] <= start:
            passed += 1
        if passed < len(taken) and taken[passed][0] < end:
            at = max(noticed.end(), min(end, taken[passed][1]))
            continue
        string = text[start:end]
        patterns = _patterns(text, start)
        if patterns:
            yield {"patterns": patterns, "string": string, "kind": "secret" if _is_seed(string) else None, "start": start, "end": end}


def _render(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


_FOUND = (
    "doc_id long, row_key long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, "
    "strings array<struct<patterns:array<string>,string:string,kind:string,start:long,end:long>>"
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    strings_type = pa.list_(
        pa.struct(
            [("patterns", pa.list_(pa.string())), ("string", pa.string()), ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
        )
    )
    for batch in pieces(batches):
        counts, base, strings = [], [], []
        for text in batch["text"].to_pylist():
            spans = find_formats(text or "")
            kinds = [kind for kind, _, _ in spans]
            counts.append([kinds.count(kind) for kind in KINDS])
            base.append(_render(spans))
            strings.append(list(_strings(text or "", spans)))
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                batch["row_key"],
                *(pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))),
                pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base]),
                pa.array(base),
                pa.array(strings, strings_type),
            ],
            ["doc_id", "row_key", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base", "strings"],
        )


def score_patterns(occurrences: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Confidence of each pattern, from rows of ``pattern, string, kind``, where seeds have a kind.

    A pattern is worth the mean of its strings, and a string the best of its patterns;
    seeds are worth 1 throughout.  Returns ``pattern, confidence, support, kind`` for patterns
    with enough different strings; ``kind`` is that of most of its seeds, null without any.
    """
    edges = occurrences.groupBy("pattern", "string").agg(F.max("kind").alias("kind"))
    support = edges.groupBy("pattern").agg(F.count("*").alias("support")).where(F.col("support") >= MIN_SUPPORT)
    edges = materialize(edges.join(support, "pattern", "left_semi"))
    seed = F.col("kind").isNotNull().cast("double")
    worth = edges.withColumn("worth", seed)
    for last in range(rounds - 1, -1, -1):
        patterns = worth.groupBy("pattern").agg(
            F.avg("worth").alias("confidence"), F.count("*").alias("support"), F.mode("kind", True).alias("kind")
        )
        patterns = materialize(patterns)
        if last:
            reached = edges.join(broadcast_if_small(patterns.select("pattern", "confidence")), "pattern")
            strings = reached.groupBy("string").agg(F.max(F.greatest(seed, "confidence")).alias("worth"))
            worth = edges.join(strings, "string")
    return patterns


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    Returns, one row per row of ``docs``: ``doc_id``, the counts ``n_email, n_ip, n_card,
    n_phone``, ``base_sha256`` over the spans of these formats, ``spans`` with all spans
    as ``kind:start:end`` (characters, end exclusive) and ``n_found``, the number of
    identifiers found by their patterns.  These come last in ``spans``, by start.  Their kind is
    ``secret``, or ``other_phone`` and the like where the pattern mostly precedes phone
    numbers; such a string holds a digit.  Null and empty texts have no spans.
    """
    key = F.xxhash64("doc_id", "text").alias("row_key")
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key).mapInArrow(_scan, _FOUND)
    found = materialize(found)
    strings = found.select("row_key", F.inline("strings")).withColumn("pattern", F.explode("patterns")).drop("patterns")
    trusted = score_patterns(strings).where(F.col("confidence") >= MIN_CONFIDENCE)
    kind = F.when(F.col("kind") == "secret", "secret").otherwise(F.coalesce(F.concat(F.lit("other_"), "kind"), F.lit("secret")))
    trusted = materialize(trusted.select("pattern", "confidence", kind.alias("found_kind")))
    placed = strings.where(F.col("start").isNotNull()).join(broadcast_if_small(trusted), "pattern")
    others = (
        placed.where((F.col("found_kind") == "secret") | F.col("string").rlike("[0-9]"))
        .groupBy("row_key", "start", "end")
        .agg(F.max_by("found_kind", F.struct("confidence", "found_kind")).alias("kind"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("others"))
    )
    rendered = F.transform("others", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    base = F.when(F.col("base") == "", F.array().cast("array<string>")).otherwise(F.array("base"))
    return found.join(others, "row_key", "left").select(
        "doc_id",
        *(f"n_{kind}" for kind in KINDS),
        "base_sha256",
        F.array_join(F.concat(base, F.coalesce(rendered, F.array().cast("array<string>"))), ",").alias("spans"),
        F.coalesce(F.size("others"), F.lit(0)).cast("long").alias("n_found"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return find_personal_data(load_table(spark, data_dir, "documents"))
