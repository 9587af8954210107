"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find what is written in the usual way.  A skip-chain random field, fitted on what the patterns
find, then looks at every other token with a digit or an ``@``: one that repeats or resembles found data,
such as a phone number without its country code further down, is likely to be the same thing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.llm.common import stored, table
from chordstats.llm.skipchain import SkipChainModel, Tokens, fit_skip_chain

KINDS = ("email", "ip", "card", "phone")
#: A token is added only if one kind is at least this likely.
CERTAINTY = 0.9
#: Documents on which the model is fitted, and tokens taken from them.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_TOKENS = 50_000
#: Digits that tokens written apart may have together to count as one number.
MOST_DIGITS = {2: 19, 3: 15}

_EVIDENCE = re.compile("[0-9@]")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[A-Za-z0-9@._%+()/-]++")
_WORD_BEFORE = re.compile(r"(\w+)\W*\Z")
_WORD_AFTER = re.compile(r"\W*(\w+)")
_NOT_DIGITS = re.compile("[^0-9]+")

_CONTEXT = 256
_SHAPES = 64
N_FEATURES = _SHAPES + 2 * _CONTEXT
_WIDTH = 12


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @, which keeps the work in proportion to the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", domain.end() if domain else at + 1)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of personal data in its usual form, ordered by place."""
    if not _EVIDENCE.search(text):
        return []
    spans = [(start, 0, end) for start, end in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGITS.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(spans)


def _shape(token: str) -> list[int]:
    """Features of how a token is written."""
    digits = _NOT_DIGITS.sub("", token)
    letters = sum(map(str.isalpha, token))
    parts = token.split(".")
    found = [0, 1 + min(len(digits), 20), 22 + min(len(parts) - 1, 4), 27 + min(letters, 3), 31 + min(token.count("-"), 3)]
    if "@" in token:
        found.append(35 + ("." in token[token.index("@"):]))
    if token.startswith("+"):
        found.append(37)
    if "(" in token or ")" in token:
        found.append(38)
    if len(parts) == 4 and all(part.isdigit() and _small(part) for part in parts):
        found.append(39)
    if not letters and 12 <= len(digits) <= 19:
        found.append(40 + _luhn(digits))
    return found[:_WIDTH - 2]


def _keys(token: str) -> list[str]:
    """Values under which look-alikes meet: the token itself, its last digits, and the name before an @."""
    keys = [token.lower()] if len(token) >= 5 else []
    digits = _NOT_DIGITS.sub("", token)
    if len(digits) >= 7:
        keys.append(digits[-7:])
    if "@" in token:
        keys.append(token[:token.index("@")].lower())
    return keys


def _tokens(text: str) -> tuple[list, list, list, list, list]:
    """Tokens with a digit or an @: their places, features, links along the chain and to look-alikes, and digits."""
    places, features, chain, alike, digits, seen = [], [], [], [], [], {}
    for match in _TOKEN.finditer(text):
        if not _EVIDENCE.search(match[0]):
            continue
        start = match.start() + len(match[0]) - len(match[0].lstrip("./-%"))
        end = match.end() - (len(match[0]) - len(match[0].rstrip("./-%+(")))
        token, number = text[start:end], len(places)
        before, after = _WORD_BEFORE.search(text[max(0, start - 24):start]), _WORD_AFTER.match(text[end:end + 24])
        found = _shape(token)
        found += [_SHAPES + crc32(before[1].lower().encode()) % _CONTEXT] if before else []
        found += [_SHAPES + _CONTEXT + crc32(after[1].lower().encode()) % _CONTEXT] if after else []
        if places and not text[places[-1][1]:start].strip(" ()-") and start - places[-1][1] <= 3:
            chain.append((number - 1, number))
        for other in {seen[key] for key in _keys(token) if key in seen}:
            alike.append((other, number))
        seen.update(dict.fromkeys(_keys(token), number))
        places.append((start, end))
        digits.append(len(_NOT_DIGITS.sub("", token)))
        features.append(found + [-1] * (_WIDTH - len(found)))
    return places, features, chain, alike, digits


def _labels(places: list[tuple[int, int]], spans: list[tuple[int, int, int]]) -> list[int]:
    """1 + kind of the pattern span that a token lies in, else 0."""
    labels, next_span, open_spans = [], 0, []
    for start, end in places:
        while next_span < len(spans) and spans[next_span][0] < end:
            open_spans.append(spans[next_span])
            next_span += 1
        open_spans = [span for span in open_spans if span[2] > start]
        labels.append(1 + max((kind for _, kind, _ in open_spans), default=-1))
    return labels


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled tokens of texts, with the labels of their neighbours."""
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            if text and _EVIDENCE.search(text):
                places, features, chain, _, _ = _tokens(text)
                labels = _labels(places, pattern_spans(text))
                before, after = [-1] * len(labels), [-1] * len(labels)
                for one, other in chain:
                    before[other], after[one] = labels[one], labels[other]
                rows += zip(features, labels, before, after, strict=True)
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            columns, [pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.int32()], strict=True)], ["features", "label", "before", "after"])


def fit_personal(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
                 sample_tokens: int = SAMPLE_TOKENS) -> SkipChainModel | None:
    """Fit the random field on what the patterns find in about ``sample_documents`` documents.

    At most ``sample_tokens`` tokens reach the driver.  Every token is shown twice: as it is, and as an
    unclear look-alike of itself, without a part of its features; this is how links get their weight.
    Returns None if the sample holds no personal data.
    """
    share = min(1.0, sample_documents / max(1, documents.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    texts = documents.where(place < share).select(F.col("text").cast("string"))
    examples = stored(texts.mapInArrow(_examples, "features array<int>, label int, before int, after int"), "personal_examples")
    found = examples.orderBy(F.xxhash64("features", "label", "before", "after"), "features", "label").limit(sample_tokens).toArrow()
    if found.num_rows == 0 or not any(found["label"].to_pylist()):
        return None
    features = np.array(found["features"].to_pylist(), np.int64)
    label, before, after = (found[name].to_numpy().astype(np.int64) for name in ("label", "before", "after"))
    unclear = np.where(np.random.default_rng(0).random(features.shape) < 0.5, -1, features)
    alone = np.full(len(label), -1)
    return fit_skip_chain(np.concatenate([features, unclear]), np.tile(label, 2), np.concatenate([before, alone]),
                          np.concatenate([after, alone]), np.concatenate([alone, label]), N_FEATURES, len(KINDS) + 1)


def _added(found: list[tuple], model: SkipChainModel) -> list[list[tuple[int, int, int]]]:
    """Spans that the model adds to each text, given its tokens and pattern spans; texts are labelled together."""
    sizes = np.cumsum([0] + [len(tokens[0]) for tokens, _ in found])
    features = np.array([row for tokens, _ in found for row in tokens[1]], np.int64).reshape(-1, _WIDTH)
    links = [np.array([(a + first, b + first) for first, (tokens, _) in zip(sizes.tolist(), found, strict=False)
                       for a, b in tokens[part]], np.int64).reshape(-1, 2) for part in (2, 3)]
    probability = model.probabilities(Tokens(features, *links))
    kinds = np.where(probability.max(1) >= CERTAINTY, probability.argmax(1), 0).tolist()
    result = []
    for first, (tokens, spans) in zip(sizes.tolist(), found, strict=False):
        places, digits, joined, added = tokens[0], tokens[4], {b for _, b in tokens[2]}, []
        taken, together = _labels(places, spans), 0
        for number, (start, end) in enumerate(places):
            kind = kinds[first + number]
            if kind and not taken[number]:
                together += digits[number]
                if (added and number in joined and added[-1][1:] == (kind - 1, places[number - 1][1])
                        and together <= MOST_DIGITS.get(kind - 1, 0)):
                    start = added.pop()[0]
                else:
                    together = digits[number]
                added.append((start, kind - 1, end))
        result.append(added)
    return result


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


_COLUMNS = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]


def _find(batches: Iterable[pa.RecordBatch], model: SkipChainModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text or "" for text in batch.column(1).to_pylist()]
        base = [pattern_spans(text) for text in texts]
        spans = list(base)
        if model is not None:
            rows, found = [], []
            for row, text in enumerate(texts):
                if _EVIDENCE.search(text):
                    rows.append(row)
                    found.append((_tokens(text), base[row]))
            if found:
                for row, added in zip(rows, _added(found, model), strict=True):
                    spans[row] = base[row] + added
        counts = [pa.array([sum(span[1] == kind for span in found) for found in base], pa.int64()) for kind in range(len(KINDS))]
        digests = pa.array([sha256(_written(found).encode()).hexdigest() for found in base])
        yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, pa.array(map(_written, spans), pa.string())],
                                         ["doc_id", *_COLUMNS])


def personal_data(documents: DataFrame, model: SkipChainModel | None) -> DataFrame:
    """Personal data of every document, one row per row of ``documents``.

    ``n_email, n_ip, n_card, n_phone`` count what the patterns find, and ``base_sha256`` is a digest of
    those places.  ``spans`` lists them together with what the model adds, as ``kind:start:end`` in code
    points, joined by commas.  Null text counts as empty.  Without a model only the patterns count.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(partial(_find, model=model), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                            "base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents, with a model fitted on a sample of them."""
    documents = table(spark, data_dir, "documents")
    return personal_data(documents, fit_personal(documents))
