"""Texts for filling in the middle, taken apart and put together again (made-up texts)."""

import hashlib
import re

import pytest

from macrolens.llm import fill_in_middle

DOCS = "doc_id long, text string, row string, place int, form int"
UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [
    "one two three four", " lead and trail \n", "\t \n", "word", "", None, "é ü  漢字 🙂 end", "has <P> in it", "a<S>b", "<M>", "<P <S M> P>",
    "no break is no space", "word " * 30_000, " " * 100_000, "x" * 100_000, "a\x0bb\x0cc\x1cd",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or three % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if four % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    given = [(len(TEXTS) * k + i, t) for k in range(8) for i, t in enumerate(TEXTS)]
    return given + given[:20] + [(None, "text without an id"), (None, None)]  # some rows repeat


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], DOCS)


@pytest.mark.parametrize("piece", [fill_in_middle.PIECE_UNITS, 3])
def test_texts_and_digests(docs, rows, monkeypatch, piece):
    if piece == 3:
        rows = [r for r in rows if len(r[1] or "") < 1000]
        docs = docs.where("text is null or length(text) < 1000")
    monkeypatch.setattr(fill_in_middle, "PIECE_UNITS", piece)
    plain = [(i, *expected(i, t), t or "") for i, t in rows]
    assert {"plain", "psm", "spm"} == {r[2] for r in plain}
    texts = fill_in_middle.rearrange(docs).collect()
    assert sorted(map(str, texts)) == sorted(f"Row(doc_id={i}, form={form!r}, text={out!r})" for i, _, form, _, _, out, _ in plain)
    digests = [tuple(r) for r in fill_in_middle.audit(docs).collect()]
    assert sorted(digests, key=str) == sorted(((i, n, form, a, b, sha(out), sha(t)) for i, n, form, a, b, out, t in plain), key=str)


def test_no_documents(docs):
    assert fill_in_middle.audit(docs.limit(0)).collect() == []
    assert fill_in_middle.rearrange(docs.limit(0)).collect() == []
