"""Personal data in texts: fixed patterns, and mentions that only resemble them.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  People
then refer to the same things in other forms: a phone number without its country
code, a mailbox without its host.  A conditional random field finds those.  Its
nodes are the tokens with a digit or an ``@``, and those that name the mailbox of
an address in the same text; patterns fix the labels of the tokens that they cover.  Neighbouring tokens share potentials, and so do covered
tokens and distant ones that repeat them wholly or in part (skip edges).
Message passing then carries labels along these edges.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict, deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.arrow import bound_batches, map_texts, row_groups
from macrolens.llm.words import ALPHANUMERIC, hash_words

KINDS = ("email", "ip", "card", "phone")
#: A token is marked when its label has at least this probability.
CONFIDENCE = 0.5
#: Messages are passed until none changes by more than this.
SETTLED = 1e-4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_WORD = re.compile(r"\S+")
_AROUND = ".,;:!?()[]{}<>\"'"
#: Mailbox names of one plain word are looked for if at most this share of all documents has the word.
RARE = 1e-4
#: Words share this many counters.
WORD_SLOTS = 1 << 18
_JOINED = re.compile(r"[A-Za-z][._+%][A-Za-z]")
_SHAPES = 1024
_LABELS = len(KINDS) + 1  # the last: none


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) << (k & 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from their ``@`` so that long texts take linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        host = _HOST.match(text, at + 1)
        if host:
            start = at
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                free = host.end()
                found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of what the patterns match, by kind and start."""
    if not _TELLING.search(text):
        return []
    found = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


@dataclass
class Tokens:
    """A document's nodes: places, labels fixed by patterns (or -1), shapes, and edges.

    Skip edges start at a token with a fixed label.
    """

    spans: list[tuple[int, int]]
    fixed: list[int]
    shapes: list[int]
    near: list[tuple[int, int]]
    skip: list[tuple[int, int]]

    def mentions(self) -> list[int]:
        """Tokens that no pattern covers, but that skip edges link to one that is covered."""
        return sorted({j for _, j in self.skip if self.fixed[j] < 0})

    def around(self, chosen: list[int]) -> tuple[Tokens, list[int]]:
        """The part of the graph that bears on the ``chosen`` tokens, and their places in it.

        What lies behind a token with a fixed label has no influence.
        """
        kept, follows = set(chosen), {j for _, j in self.near}
        for start in chosen:
            for step in (-1, 1):
                i = start
                while (i if step < 0 else i + 1) in follows:
                    i += step
                    if i in kept and self.fixed[i] < 0:
                        break  # its own way on has been or will be walked
                    kept.add(i)
                    if self.fixed[i] >= 0:
                        break
        kept |= {i for i, j in self.skip if self.fixed[j] < 0}
        order = sorted(kept)
        place = {i: k for k, i in enumerate(order)}
        inner = lambda edges: [(place[i], place[j]) for i, j in edges if i in place and j in place and (self.fixed[i] < 0 or self.fixed[j] < 0)]
        part = Tokens(*[[x[i] for i in order] for x in (self.spans, self.fixed, self.shapes)], inner(self.near), inner(self.skip))
        return part, [place[i] for i in chosen]


def _shape(token: str) -> int:
    form = re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 20)}", re.sub(r"[^\W0-9_]+", "a", token))
    return zlib.crc32(form.encode()) % _SHAPES


def _keys(token: str, covering: str | None, names: set[str]) -> set[str]:
    """What a token has in common with tokens that mean the same thing."""
    keys = {token.lower()} if len(token) >= 5 or token.lower() in names else set()
    for text in (token, covering or ""):
        digits = _digits(text)
        if len(digits) >= 7 and len(digits) * 2 >= len(text):
            keys.add(digits[-7:])
        name = text.partition("@")[0].strip(_AROUND).lower() if "@" in text else ""
        if name in names or len(name) >= 5 and _TELLING.search(name):
            keys.add(name)
    return keys


def _skip_edges(fixed: list[int], keys: list[set[str]]) -> list[tuple[int, int]]:
    """Links from covered tokens to all that share a key with them, directly or through others.

    Each key links its tokens to one covered token, so edges grow with the text and
    not with its square, and a mention is one step from its source however often it repeats.
    """
    sharing = defaultdict(list)
    for i, own in enumerate(keys):
        for key in own:
            sharing[key].append(i)
    source = {i: i for i, label in enumerate(fixed) if label >= 0}
    edges, reached = [], deque(source)
    while reached:
        i = reached.popleft()
        for key in sorted(keys[i]):
            for j in sharing.pop(key, ()):
                if j != i and (fixed[i] >= 0 or j not in source):
                    edges.append((source[i], j))
                    if j not in source:
                        source[j] = source[i]
                        reached.append(j)
    return edges


def _word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counters of all words, and each row's first position among them."""
    words, bounds = hash_words(data, offsets, ALPHANUMERIC)
    return (words % np.uint64(WORD_SLOTS)).astype(np.int64), bounds


def _is_rare(name: str, rare: np.ndarray) -> bool:
    data = np.frombuffer(name.encode(), np.uint8)
    return bool(rare[_word_slots(data, np.array([0, len(data)]))[0]].any())


def _mailboxes(text: str, spans: list[tuple[int, int, int]], rare: np.ndarray | None) -> set[str]:
    """Names before the ``@`` of a text's addresses that have no digit, or are short, but still name a person.

    "jane.doe" can only be a name.  "apple" may be any word, and is taken for a name
    where it is rare among all documents.
    """
    names = {text[a : text.index("@", a)].strip(_AROUND).lower() for kind, a, _ in spans if KINDS[kind] == "email"}
    doubtful = {x for x in names if x and (len(x) < 5 or not _TELLING.search(x))}
    return {x for x in doubtful if _JOINED.search(x) or rare is not None and _is_rare(x, rare)}


def tokens_of(text: str, spans: list[tuple[int, int, int]], rare: np.ndarray | None = None) -> Tokens:
    """Nodes and edges of a text; ``rare`` tells which counters' words are rare in the corpus."""
    found = Tokens([], [], [], [], [])
    cover = sorted((a, b, kind) for kind, a, b in spans)
    keys: list[set[str]] = []
    names = _mailboxes(text, spans, rare)
    k = 0
    for m in (_TOKEN if all(map(_TELLING.search, names)) else _WORD).finditer(text):
        word = m[0].strip(_AROUND)
        if not _TELLING.search(word) and word.lower() not in names:
            continue
        a = text.index(word, m.start())
        b = a + len(word)
        while k < len(cover) and cover[k][1] <= a:
            k += 1
        inside = cover[k] if k < len(cover) and cover[k][0] < b else None
        i = len(found.spans)
        if i and text[found.spans[-1][1] : a].isspace() and a - found.spans[-1][1] <= 2:
            found.near.append((i - 1, i))
        if cover:
            keys.append(_keys(word, text[inside[0] : inside[1]] if inside else None, names))
        found.spans.append((a, b))
        found.fixed.append(inside[2] if inside else -1)
        found.shapes.append(_shape(word))
    found.skip += _skip_edges(found.fixed, keys) if cover else []
    return found


@dataclass(frozen=True)
class Field:
    """Log potentials: of labels by shape, of neighbouring labels, of equal labels across a skip edge.

    ``rare`` tells which counters' words are rare in the corpus.
    """

    shape: np.ndarray
    near: np.ndarray
    skip: float
    rare: np.ndarray

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Label probabilities of every token after message passing."""
        node = self.shape[tokens.shapes].copy()
        for i, label in enumerate(tokens.fixed):
            if label >= 0:
                node[i] = -np.inf  # no number of messages can outweigh a pattern
                node[i, label] = 0.0
        edges = [(i, j, self.near) for i, j in tokens.near] + [(i, j, np.eye(_LABELS) * self.skip) for i, j in tokens.skip]
        if edges:
            source = np.array([e[0] for e in edges] + [e[1] for e in edges])
            target = np.array([e[1] for e in edges] + [e[0] for e in edges])
            pair = np.array([e[2] for e in edges] + [e[2].T for e in edges])
            back = np.roll(np.arange(len(source)), len(edges))
            sent = np.zeros((len(source), _LABELS))
            change = np.inf
            while change > SETTLED:
                belief = node.copy()
                np.add.at(belief, target, sent)
                out = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, axis=1)
                step = 0.5 * (out - np.logaddexp.reduce(out, axis=1, keepdims=True) - sent)
                sent += step
                change = np.abs(step).max()
            np.add.at(node, target, sent)
        return np.exp(node - np.logaddexp.reduce(node, axis=1, keepdims=True))


def rare_words(docs: DataFrame) -> np.ndarray:
    """For every counter, whether at most ``RARE`` of all documents have a word that it counts.

    Each task adds up its documents first.  Words that share a counter can only seem
    more frequent, and in a corpus of few documents none is known to be rare.
    """

    def count(batches):
        documents, seen = 0, np.zeros(WORD_SLOTS, np.int64)
        for batch in batches:
            documents += batch.num_rows
            for _, data, offsets in row_groups(batch):
                slots, bounds = _word_slots(data, offsets)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                seen += np.bincount(np.unique(row * WORD_SLOTS + slots) % WORD_SLOTS, minlength=WORD_SLOTS)
        slot = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"slot": np.append(slot, -1), "n": np.append(seen[slot], documents)})

    bound_batches(docs.sparkSession)
    counts = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(WORD_SLOTS + 1, np.int64)  # the last: documents
    seen[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    return seen[:-1] <= RARE * seen[-1] if RARE * seen[-1] >= 1 else np.zeros(WORD_SLOTS, bool)


def learn(docs: DataFrame) -> Field:
    """Estimate the potentials from all documents, with the patterns' spans as labels.

    Tasks send counts by shape, by pair of neighbours and by skip edge; the
    result has a fixed size.
    """

    def count(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        seen: Counter = Counter()
        for text in rows.column(0).to_pylist():
            if text and _TELLING.search(text):
                tokens = tokens_of(text, pattern_spans(text))
                label = [x % _LABELS for x in tokens.fixed]
                # A linked token that no pattern covers may still be a mention, so it is no evidence.
                unsure = set(tokens.mentions())
                seen.update(("shape", s, x) for i, (s, x) in enumerate(zip(tokens.shapes, label)) if i not in unsure)
                seen.update(("near", label[i], label[j]) for i, j in tokens.near if i not in unsure and j not in unsure)
                seen.update(("skip", int(label[i] == label[j]), 0) for i, j in tokens.skip if j not in unsure)
        what, x, y = zip(*seen) if seen else ((), (), ())
        return {"what": pa.array(what, pa.string()), "x": pa.array(x, pa.int32()), "y": pa.array(y, pa.int32()), "n": pa.array(seen.values(), pa.int64())}

    counts = map_texts(docs.select("text"), count, "what string, x int, y int, n long").groupBy("what", "x", "y").agg(F.sum("n").alias("n"))
    shape, near, skip = np.full((_SHAPES, _LABELS), 0.1), np.ones((_LABELS, _LABELS)), np.array([1.0, 50.0])
    shape[:, -1] = 1.0
    for row in counts.collect():
        if row.what == "skip":
            skip[row.x] += row.n
        else:
            (shape if row.what == "shape" else near)[row.x, row.y] += row.n
    shape /= shape.sum(axis=1, keepdims=True)
    near /= near.sum()
    # Odds against the labels' own frequency, so that neither counts twice.
    near = np.log(near / near.sum(axis=1, keepdims=True) / near.sum(axis=0, keepdims=True))
    return Field(np.log(np.clip(shape, 0.02, 1)), np.clip(near, -2, 2), float(np.clip(np.log(skip[1] / skip[0]), 0, 6)), rare_words(docs))


def personal_spans(text: str | None, field: Field) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The patterns' spans, and all spans: kind, start and end, by kind and start.

    A token is added only where skip edges lead from it to a pattern's span: its
    form alone never is enough.
    """
    base = pattern_spans(text or "")
    if not base:
        return base, base
    tokens = tokens_of(text, base, field.rare)
    linked = tokens.mentions()
    if not linked:
        return base, base
    tokens, linked = tokens.around(linked)
    likely = field.marginals(tokens)
    more = [(int(likely[i].argmax()), *tokens.spans[i]) for i in linked if likely[i, :-1].max() >= CONFIDENCE]
    return base, sorted([*base, *more])


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Personal data of every whole text: ``doc_id, base, spans``, both lists of
    ``kind, start, end`` in code points, end exclusive.

    Null and empty texts have none; repeated rows get a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]

    def search(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        found = [personal_spans(text, shared.value) for text in rows.column(1).to_pylist()]
        return {"doc_id": rows.column(0), "base": pa.array([named(x) for x, _ in found], kind), "spans": pa.array([named(x) for _, x in found], kind)}

    spans = "array<struct<kind:string,start:long,end:long>>"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), search, f"doc_id long, base {spans}, spans {spans}")


def redact(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, as in ``<EMAIL>``.

    Columns stay as they are, but ``n_chars``, where there is one, follows the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("string")
    def clean(texts):
        def one(text):
            if text is None:
                return None
            parts, at = [], 0
            for a, b, k in sorted((a, b, k) for k, a, b in personal_spans(text, shared.value)[1]):
                if a >= at:
                    parts += [text[at:a], f"<{KINDS[k].upper()}>"]
                at = max(at, b)
            return "".join([*parts, text[at:]])

        return texts.map(one)

    docs = docs.withColumn("text", clean("text"))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = find_personal_data(docs, learn(docs))
    listed = lambda c: F.concat_ws(",", F.transform(c, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))))
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(base, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
