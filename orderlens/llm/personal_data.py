"""Finds personal data with patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and telephone numbers written in
full.  The field then looks at what else resembles them: long numbers and words with an at
sign.  Neighbouring mentions share a potential, and so do distant ones that end in the same
digits or name the same mailbox, however far apart.  Loopy message passing spreads the known
labels along these links, so a number written in full once is also found where it lacks its
country code.  Mentions that patterns found keep their label; the field only adds to them.

The potentials are trained piecewise: each is the smoothed log ratio of counts taken over all
documents, with the patterns' findings as labels.

Defined results: null and empty texts have no spans; positions are code points, ends exclusive;
repeated rows are read alike; only the named columns are read, so other columns may have any
name; an empty table trains a field that adds nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")
NONE = len(KINDS)
# A mention is added when its label is this likely; message passing that does not settle stops after
# so many rounds and one more for each mention, enough to cross the document.
MIN_PROBABILITY = 0.8
ROUNDS = 10

# Counts start at this, so that none is zero.
SMOOTHING = 0.1
UNSEEN = float(np.log((1 + SMOOTHING) / SMOOTHING))

Span = tuple[int, int, int]  # label, start, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that starts inside a run of digits could also start with the run.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().\-/]{0,3}[0-9])+")
_AFTER_AT = re.compile(r"[^\s@]+")
_HINT = re.compile("[0-9@]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _around_at(text: str, before: Callable[[str], bool], after: re.Pattern) -> Iterator[tuple[int, int]]:
    """Spans of characters that suit ``before``, an at sign, and a match of ``after``.

    Read from each at sign backwards, so that a long run of letters is read once."""
    end, at = 0, text.find("@")
    while at != -1:
        start = at
        while start > end and before(text[start - 1]):
            start -= 1
        match = after.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def find_patterns(text: str) -> list[Span]:
    """Mentions written in full, in order of start, then kind."""
    found = [(0, *span) for span in _around_at(text, _LOCAL.__contains__, _DOMAIN)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((3, *m.span()))
    return sorted(found, key=lambda s: (s[1], s[0]))


def mentions(text: str, known: list[Span]) -> list[Span]:
    """``known`` and everything else that resembles personal data, labelled none, in order."""
    covered = sorted((start, end) for _, start, end in known)
    alike = [m.span() for m in _NUMBER.finditer(text) if sum(map(str.isdigit, m[0])) >= 7]
    alike += _around_at(text, lambda c: c != "@" and not c.isspace(), _AFTER_AT)
    free = []
    for start, end in alike:
        i = bisect_left(covered, (end, 0))
        if not any(stop > start for _, stop in covered[max(0, i - len(KINDS)):i]):
            free.append((NONE, start, end))
    return sorted(known + free, key=lambda s: (s[1], s[0]))


def features(text: str, start: int, end: int) -> list[str]:
    """What a mention looks like, as a few values of bounded number."""
    word = text[start:end]
    if "@" in word:
        return ["at sign", f"dot {'.' in word.partition('@')[2]}"]
    digits = _NOT_DIGITS.sub("", word)
    return [f"digits {min(len(digits), 20)}", f"dots {min(word.count('.'), 4)}", f"plus {text[max(0, start - 1):start + 1].count('+')}",
            f"luhn {14 <= len(digits) <= 19 and passes_luhn(digits)}"]


def likeness(word: str) -> str:
    """Mentions with equal likeness share a potential."""
    return word.partition("@")[0].lower() if "@" in word else _NOT_DIGITS.sub("", word)[-7:]


def _links(text: str, nodes: list[Span]) -> list[tuple[str, int, int]]:
    """Chain links between neighbours and skip links to the next similar mention."""
    links, last = [("chain", i, i + 1) for i in range(len(nodes) - 1)], {}
    for i, (_, start, end) in enumerate(nodes):
        key = likeness(text[start:end])
        if key in last:
            links.append(("skip", last[key], i))
        last[key] = i
    return links


def train(docs: DataFrame, text: str = "text") -> dict[str, np.ndarray]:
    """Log potentials: one value per label for features, a label by label table for links."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for value in batch.column(0):
                body = value.as_py()
                nodes = mentions(body, find_patterns(body))
                for label, start, end in nodes:
                    seen.update((name, label, -1) for name in features(body, start, end))
                seen.update((kind, nodes[i][0], nodes[j][0]) for kind, i, j in _links(body, nodes))
        if seen:
            names, a, b = zip(*seen)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                              pa.array(list(seen.values()), pa.int64())], names=["name", "a", "b", "n"])

    counted = (docs.where(F.col(text).rlike("[0-9@]")).select(text).mapInArrow(count, "name string, a int, b int, n long")
               .groupBy("name", "a", "b").agg(F.sum("n").alias("n")).collect())  # under a thousand rows by construction
    tables: dict[str, np.ndarray] = {}
    for row in counted:
        shape = (len(LABELS), len(LABELS)) if row["b"] >= 0 else (len(LABELS),)
        tables.setdefault(row["name"], np.full(shape, SMOOTHING))[(row["a"], row["b"]) if row["b"] >= 0 else row["a"]] += row["n"]
    # Links count either way; each is compared with what its ends would give by chance.
    for name, table in tables.items():
        if table.ndim == 2:
            table = table + table.T
            table = table * table.sum() / np.outer(table.sum(axis=1), table.sum(axis=0))
        tables[name] = np.log(table / table.sum())
    return tables


def _own_potential(found: list[np.ndarray | None]) -> np.ndarray:
    """What the features of a mention that no pattern matched say about its label.

    They overlap, so they weigh in with their mean.  Each feature that no text had in training
    counts in full against all personal data, as if it had been seen once without any.
    """
    known = [table for table in found if table is not None]
    if not known:
        return np.zeros(len(LABELS))
    unseen = (len(found) - len(known)) * UNSEEN
    return np.sum(known, axis=0) / len(found) + np.where(np.arange(len(LABELS)) == NONE, 0.0, -unseen)


def label_mentions(text: str, known: list[Span], potentials: dict[str, np.ndarray]) -> list[Span]:
    """The mentions that the field adds to ``known``."""
    nodes = mentions(text, known)
    if len(nodes) == len(known):
        return []  # nothing to label
    own = np.stack([_own_potential([potentials.get(f) for f in features(text, s, e)]) if label == NONE
                    else np.where(np.arange(len(LABELS)) == label, 0.0, -50.0) for label, s, e in nodes])
    links = [(potentials[kind], i, j) for kind, i, j in _links(text, nodes) if kind in potentials]
    ends = np.array([(i, j) for _, i, j in links] + [(j, i) for _, i, j in links], dtype=int).reshape(-1, 2)
    tables = np.stack([t for t, _, _ in links] * 2) if links else np.zeros((0, len(LABELS), len(LABELS)))
    back = np.roll(np.arange(len(ends)), len(links))
    sent = np.zeros((len(ends), len(LABELS)))
    for _ in range(ROUNDS + len(nodes)):
        belief = own.copy()
        np.add.at(belief, ends[:, 1], sent)
        outgoing = belief[ends[:, 0]] - sent[back]
        new = np.logaddexp.reduce(tables + outgoing[:, :, None], axis=1)
        new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
        settled, sent = np.abs(new - sent).max(initial=0) < 1e-4, new
        if settled:
            break
    belief = own.copy()
    np.add.at(belief, ends[:, 1], sent)
    chance = np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))
    return [(int(p.argmax()), s, e) for (label, s, e), p in zip(nodes, chance)
            if label == NONE and p.argmax() != NONE and p.max() >= MIN_PROBABILITY]


def find_personal_data(docs: DataFrame, potentials: dict[str, np.ndarray], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document: ``key``, the ``base`` spans of the patterns and all ``spans``, in order."""
    shared = docs.sparkSession.sparkContext.broadcast(potentials)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, every = [], []
            for value in batch.column(1):
                body = value.as_py() or ""
                known = find_patterns(body) if _HINT.search(body) else []
                added = label_mentions(body, known, shared.value)
                for column, spans in ((base, known), (every, sorted(known + added, key=lambda s: (s[1], s[0])))):
                    column.append([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, kind), pa.array(every, kind)], names=["key", "base", "spans"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    spans = "array<struct<kind:string,start:long,end:long>>"
    return (docs.select(key, text).mapInArrow(find, f"key {docs.schema[key].dataType.simpleString()}, base {spans}, spans {spans}")
            .withColumnRenamed("key", key))
