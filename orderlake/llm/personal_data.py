"""Personal data in texts: identifiers, and terms that give away whose they are."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import folded_words
from orderlake.operators.snapshots import stage_table

#: Kinds of spans in their order within a document's result.
KINDS = ("email", "ip", "card", "phone", "term")

# Possessive repeats keep every search linear in the text, also in long runs of digits.
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\x00-/:-@\[-`{-\x7f]+")
DIGITS = re.compile(r"[0-9]")

#: Words on either side of an identifier that count as its context.
CONTEXT_WORDS = 8


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text, start - 1):
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return sum(values[::2] + [2 * value - 9 * (value > 4) for value in values[1::2]]) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every email, IP address, card and phone number, by kind and start.

    Matches of one kind are leftmost and do not overlap.  Address parts are at most 255, cards
    have 16 to 19 digits that pass the Luhn check, phone numbers have 8 to 15 digits.
    """
    found = [(0, start, end) for start, end in _emails(text)]
    if DIGITS.search(text):
        found += [(1, *match.span()) for match in IP.finditer(text)
                  if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in match[0].split("."))]
        for match in CARD.finditer(text):
            if match.end() - match.start() >= 16:
                digits = match[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    found.append((2, *match.span()))
        found += [(3, *match.span()) for match in PHONE.finditer(text)
                  if 8 <= len(DIGITS.findall(match[0])) <= 15]
    return found


def _nearby(text: str, start: int, end: int) -> list[re.Match]:
    """The words around a span, up to ``CONTEXT_WORDS`` on either side."""
    reach = 16
    while True:  # widen until the words before are complete
        low = max(0, start - reach * CONTEXT_WORDS)
        before = list(TERM.finditer(text, low, start))
        if low == 0 or len(before) > CONTEXT_WORDS:
            break
        reach *= 4
    after = []
    for match in TERM.finditer(text, end):
        after.append(match)
        if len(after) == CONTEXT_WORDS:
            break
    return before[-CONTEXT_WORDS:] + after


def _merged(found: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The stretches of text that identifiers cover, in order and apart."""
    stretches: list[tuple[int, int]] = []
    for start, end in sorted((start, end) for _, start, end in found):
        if stretches and start < stretches[-1][1]:
            start, last = stretches.pop()
            end = max(end, last)
        stretches.append((start, end))
    return stretches


def _touches(stretches: list[tuple[int, int]], match: re.Match) -> bool:
    before = bisect_left(stretches, (match.end(),)) - 1
    return before >= 0 and match.start() < stretches[before][1]


def spans_of(text: str, terms: Collection[str] = ()) -> list[tuple[int, int, int]]:
    """The identifiers of a text, then every place of ``terms`` outside of them."""
    found = identifiers(text)
    if len(terms):
        known, covered = set(terms), _merged(found)
        found += [(KINDS.index("term"), *match.span()) for match in TERM.finditer(text)
                  if match[0].lower() in known and not _touches(covered, match)]
    return found


def _contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words around every identifier, with a hash of all words that stand there."""
    for frame in frames:
        contexts = []
        for text in frame["text"]:
            text = text or ""
            found = identifiers(text)
            around, covered = [], _merged(found)
            for kind, start, end in found:
                entity = f"{KINDS[kind]}:{text[start:end].lower()}"
                words = [match for match in _nearby(text, start, end) if not _touches(covered, match)]
                seen = xxhash.xxh64_intdigest(" ".join(match[0].lower() for match in words).encode("utf-8", "surrogatepass")) >> 1
                around += [{"entity": entity, "term": match[0].lower(), "context": seen} for match in words if not match[0].isdigit()]
            contexts.append(around)
        yield pd.DataFrame({"row": frame["row"], "around": contexts})


def revealing_terms(docs: DataFrame, min_bits: float = 6.0, min_share: float = 0.5, min_contexts: int = 3,
                    text_column: str = "text") -> DataFrame:
    """(term): the lower-case words that reveal an identifier even where it is removed.

    Such a word is a rare name that is always next to the same address.  How much a word reveals
    is estimated from all documents: the pointwise mutual information of the word and the
    identifier, in bits, from the share of the word's documents in which it stands near the
    identifier, against the identifier's share of all documents.  A word counts if it reveals
    ``min_bits``, if the identifier is near it in ``min_share`` of its documents, and if they
    meet in ``min_contexts`` different contexts, so copies of one text are no evidence.

    Word counts are combined per task before they are shuffled, and only words near identifiers
    take part in the join.
    """
    found = stage_table(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"))
        .mapInPandas(_contexts, "row BIGINT, around ARRAY<STRUCT<entity STRING, term STRING, context BIGINT>>"), "identifiers")
    near = found.select("row", F.explode("around").alias("one")).select("row", "one.*")
    pairs = near.groupBy("entity", "term").agg(
        F.approx_count_distinct("row", 0.02).alias("together"),
        F.size(F.collect_set(F.pmod("context", F.lit(1024)))).alias("contexts")).where(F.col("contexts") >= min_contexts)
    total = found.count()
    entities = near.select("entity", "row").groupBy("entity").agg(F.approx_count_distinct("row", 0.02).alias("documents"))
    known = docs.select(F.explode(F.array_distinct(folded_words(F.col(text_column)))).alias("term")).groupBy(
        "term").agg(F.count("*").alias("spread"))
    share = F.least(F.lit(1.0), F.col("together") / F.col("spread"))
    return stage_table(
        pairs.join(known, "term").join(entities, "entity")
        .where((share >= min_share) & (F.log2(share * total / F.col("documents")) >= min_bits))
        .select("term").distinct(), "revealing-terms")


def _with_terms(docs: DataFrame, terms: DataFrame, text_column: str) -> DataFrame:
    """(doc, terms): every row as a struct, with those of ``terms`` that its text holds, or NULL.

    Only the distinct words of the texts meet the terms.  Texts are joined by their hash with what they
    hold; they are shuffled only if that is too much for Spark to broadcast.
    """
    text = F.col(text_column)
    holding = stage_table(
        docs.select(F.md5(text).alias("text_hash"), F.explode(F.array_distinct(folded_words(text))).alias("term"))
        .join(terms, "term").groupBy("text_hash").agg(F.collect_set("term").alias("terms")), "texts-with-terms")
    return docs.select(F.struct("*").alias("doc"), F.md5(text).alias("text_hash")).join(
        holding, "text_hash", "left").select("doc", "terms")


def find_personal_data(docs: DataFrame, min_bits: float = 6.0, min_share: float = 0.5, min_contexts: int = 3,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans): the personal data of every document, one row per input row.

    ``spans`` is an array of (kind, start, end) in code points, end exclusive, ordered by kind
    (see ``KINDS``) and start.  Identifiers are found by pattern.  Spans of kind ``term`` are all
    places of words that reveal an identifier (see :func:`revealing_terms`), also far from it and
    in documents without it.  NULL and empty texts have no spans.
    """
    @F.pandas_udf("array<struct<kind int, start int, end int>>")
    def spans(texts: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": kind, "start": start, "end": end} for kind, start, end in spans_of(
            text or "", () if own is None else own)] for text, own in zip(texts, terms)], dtype="object")

    known = revealing_terms(docs, min_bits, min_share, min_contexts, text_column)
    return _with_terms(docs, known, text_column).select(
        F.col("doc")[id_column].alias(id_column), spans(F.col("doc")[text_column], "terms").alias("spans"))


def redact(text: str | None, spans: Iterable[tuple[int, int, int]], generalise: bool = True) -> str | None:
    """The text with every span replaced by its kind in angle brackets, or removed.

    Overlapping spans are replaced as one, under the kind of the first.
    """
    if text is None:
        return None
    parts, end = [], 0
    for kind, start, stop in sorted(((kind, start, stop) for kind, start, stop in spans), key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"<{KINDS[kind]}>" if generalise else ""]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def without_personal_data(docs: DataFrame, generalise: bool = True, min_bits: float = 6.0, min_share: float = 0.5,
                          min_contexts: int = 3, text_column: str = "text") -> DataFrame:
    """The documents with all that :func:`find_personal_data` finds generalised to its kind, or removed.

    All rows and columns stay, and only the texts change.  NULL stays NULL.
    """
    @F.pandas_udf("string")
    def clean(texts: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([redact(text, spans_of(text or "", () if own is None else own), generalise)
                          for text, own in zip(texts, terms)], dtype="object")

    known = revealing_terms(docs, min_bits, min_share, min_contexts, text_column)
    return _with_terms(docs, known, text_column).select(*[
        (clean(F.col("doc")[name], "terms") if name == text_column else F.col("doc")[name]).alias(name) for name in docs.columns])
