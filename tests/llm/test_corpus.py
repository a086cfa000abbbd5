"""Corpus operators on small made-up rows, odd ones included."""

import os
import re
import time
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from macrolens.llm import chat, contamination, mixing, near_duplicates, neighbours, personal_data, quality, revisits, token_lengths, url_filter

DOCS = "doc_id long, text string, lang string, source string"


def docs(spark, *texts):
    return spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], DOCS)


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(k, 80) for k in range(4)]
    texts = [*base, base[0], base[1] + " more", base[2].upper(), " ".join(base[3].split()[:60]), None, "", "one two", "One  two", " \n"]
    texts += [" ".join(w if k != i else "edited" for k, w in enumerate(base[0].split())) for i in range(20, 60, 2)]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs(spark, *texts)).collect()}
    assert found == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_similar_sets_share_a_pair_of_neighbours():
    needed = near_duplicates.neighbours_needed
    for n in range(1, 300):
        for m in range(n * 8 // 10, n * 5 // 4 + 1):
            both = max(-(-80 * (n + m) // 180), 1)  # the least overlap of similar sets
            if both <= min(n, m) and (n, m) != (both, both):
                parted = 2 * (n - both) + m - both
                assert parted < min(needed(n), n - 1)


def test_near_duplicates_in_a_large_region(spark):
    # All share a long passage; every fifth text also has a near copy.
    shared = prose(99, 60)
    texts = [f"{prose(k, 20)} {shared} {prose(k + 5000, 20)}" for k in range(1100)]
    texts += [t + " again" for t in texts[::5]]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs(spark, *texts)).collect()}
    assert found == {i: i if i < 1100 else 5 * (i - 1100) for i in range(len(texts))}


def test_texts_that_share_many_regions_meet_once(spark):
    regions = spark.range(30).selectExpr("id AS token", "explode(sequence(1L, 11L)) AS rep").selectExpr(
        "token", "rep", "int(rep) AS place", "100L AS n", "0L AS m0", "0L AS m1", "0L AS m2", "0L AS m3", "rep AS label", "array(0L) AS known"
    )
    left = near_duplicates._open_regions(regions, 1, spark.createDataFrame([], "a long, b long"))
    met = [frozenset(r) for r in near_duplicates._meetings(left, 10).collect()]
    assert len(met) == 45 and set(met) == {frozenset(pair) for pair in combinations(range(2, 12), 2)}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(docs(spark, "a").limit(0)).collect() == []


def test_benchmark_windows(spark):
    item, short = prose(1, 14), "tiny Item"
    items = spark.createDataFrame([("7", item), ("10", short), ("10", short), (None, prose(2, 12)), ("3", None)], "item_id string, text string")
    texts = ["x " + item.replace(" ", ", ") + " y", " ".join(item.split()[:9]), "a tiny-item here", prose(2, 12), None, ""]
    expected = {0: (16, 14, 1), 1: (9, 0, 0), 2: (4, 2, 1), 3: (12, 12, 0), 4: (0, 0, 0), 5: (0, 0, 0)}
    for block in (contamination.BLOCK, 20):  # in one pass, and in several
        report = contamination.contamination_report(contamination.find_benchmark_text(docs(spark, *texts), items, block))
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in report.collect()} == expected


def test_each_row_has_its_own_benchmark_hits(spark):
    items = spark.createDataFrame([(str(k), prose(k, 12)) for k in range(3)], "item_id string, text string")
    rows = [(1, prose(0, 12)), (1, prose(0, 12)), (None, prose(1, 12)), (None, prose(2, 12)), (None, prose(9, 12))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (contamination.BLOCK, 20):  # in one pass, and in several
        found = contamination.find_benchmark_text(table, items, block).collect()
        assert sorted((r.doc_id or 0, r["items"], len(r.spans)) for r in found) == [(0, [], 0), (0, ["1"], 1), (0, ["2"], 1), (1, ["0"], 1), (1, ["0"], 1)]


def test_quality_learns_from_labels(spark):
    good, bad = [prose(k, 40) for k in range(60)], [prose(k, 40).replace(" ", "*** ") for k in range(60)]
    table = docs(spark, *good, *bad, None, "")
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)] + [(5, None, None)], "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r for r in quality.score_quality(table, quality.fit(table, labels)).collect()}
    assert all(scored[i].predicted == int(i < 60) for i in range(120))
    assert 0 <= scored[120].score <= 1 and scored[120].score == scored[121].score


def test_quality_is_learned_in_a_task(spark, monkeypatch):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    monkeypatch.setattr(quality, "learn", lambda counts, labels, rate: os.getpid())
    assert quality.fit(docs(spark, *[prose(k, 20) for k in range(20)]), labels) != os.getpid()


def test_patterns_agree_with_plain_expressions():
    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and personal_data.passes_luhn(re.sub(r"\D", "", m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
    ]
    rng = np.random.default_rng(0)
    # Made-up pieces, so that addresses and numbers touch in odd ways.
    pieces = ["1", "255", "9", "a", ".", "@", "b.c", "-", " ", "+", "(", ")", "_", "4556737586899855"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces, rng.integers(1, 24)))
        expected = [(k, *m.span()) for k, (p, ok) in enumerate(plain) for m in re.finditer(p, text) if ok(m[0])]
        assert personal_data.pattern_spans(text) == expected, text
    assert personal_data.pattern_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_repeated_mentions_are_found_and_redacted(spark):
    # Made-up phone number and address.
    text = "ring +1 (489) 555-0950 now, or later 555-0950; code 77"
    table = docs(spark, *[text] * 5, None, "", "nothing 12 here").drop("source")
    field = personal_data.learn(table)
    base, spans = personal_data.personal_spans(text, field)
    assert [text[a:b] for _, a, b in base] == ["+1 (489) 555-0950"]
    assert [text[a:b] for _, a, b in spans] == ["+1 (489) 555-0950", "555-0950"]
    clean = {r.doc_id: r.text for r in personal_data.redact(table, field).collect()}
    assert clean[0] == "ring <PHONE> now, or later <PHONE>; code 77"
    assert (clean[5], clean[6], clean[7]) == (None, "", "nothing 12 here")


@pytest.mark.parametrize("others", [0, 500])
def test_mentions_are_found_however_often_they_repeat(spark, others):
    # Made-up phone number, and part numbers of the same form.
    texts = ["ring +1 (489) 555-0950 now" + ", or later 555-0950 again" * n for n in (2, 15, 50)]
    field = personal_data.learn(docs(spark, *texts, *[f"part {200 + k}-{1000 + k} is sold out" for k in range(others)]))
    for n, text in zip((2, 15, 50), texts):
        assert [text[a:b] for _, a, b in personal_data.personal_spans(text, field)[1]] == ["+1 (489) 555-0950"] + ["555-0950"] * n


def test_forms_cover_whole_tokens():
    long = "/".join(["path"] * 40)
    forms = [personal_data.tokens_of(long + end, []).shapes for end in ("/12", "/12/page", "@page")]
    assert len({s for (s,) in forms}) == 3


def test_mailboxes_without_digits_are_found_without_their_host(spark):
    # Made-up addresses.
    text = "Write to jane.doe@example.org or support@example.org. Our support team asks Jane.Doe, (jane.doe) or jane."
    field = personal_data.learn(docs(spark, text, "plain words, and jane.doe alone"))
    found = [text[a:b] for _, a, b in personal_data.personal_spans(text, field)[1]]
    assert found == ["jane.doe@example.org", "support@example.org", "Jane.Doe", "jane.doe"]
    assert personal_data.personal_spans("plain words, and jane.doe alone", field)[1] == []


def test_ordinary_words_are_no_mailboxes(spark):
    # Made-up addresses.
    apple = "Write to apple@example.org. We sell apple juice, apple pie and more apple."
    name = "Write to janedoe@example.org or jd@example.org. Then janedoe or JD calls back."
    many = spark.range(20000).selectExpr("id as doc_id", "if(id % 100 = 0, 'an apple a day', concat('word', id)) as text")
    field = personal_data.learn(many.unionByName(docs(spark, apple, name).select("doc_id", "text")))
    marked = lambda text, field: [text[a:b] for _, a, b in personal_data.personal_spans(text, field)[1]]
    assert marked(apple, field) == ["apple@example.org"]
    assert marked(name, field) == ["janedoe@example.org", "jd@example.org", "janedoe", "JD"]
    assert marked(name, personal_data.learn(docs(spark, name))) == ["janedoe@example.org", "jd@example.org"]  # too few documents to tell


def test_labels_do_not_depend_on_what_lies_behind_patterns(spark):
    # Made-up phone numbers.
    rng = np.random.default_rng(4)
    parts = ["+1 (489) 555-0950", "555-0950", "12", "7-7", "word", "+1 (489) 555-7711", "555-7711"]
    text = " ".join(parts[k] for k in rng.integers(0, 7, 400))
    field = personal_data.learn(docs(spark, text))
    tokens = personal_data.tokens_of(text, personal_data.pattern_spans(text))
    linked = tokens.mentions()
    part, places = tokens.around(linked[:1] + linked[5:])
    alone, these = tokens.around(linked)
    assert len(linked) > 50 and part.spans[places[0]] == tokens.spans[linked[0]]
    assert np.allclose(field.marginals(alone)[these], field.marginals(tokens)[linked], atol=1e-2)


def test_long_texts_of_numbers_are_searched_quickly(spark):
    # Made-up phone number.
    text = "+1 (489) 555-0950 is 555-0950. " + "17 x " * 250_000
    field = personal_data.learn(docs(spark, "12 13"))
    begun = time.process_time()
    assert len(personal_data.personal_spans(text, field)[1]) == 2
    assert time.process_time() - begun < 10


def test_nearest_vectors_match_exact_search(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 16)))]
    rows += [(400 + i, rows[7][1]) for i in range(30)] + [rows[3]]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    index, rotation = neighbours.index_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = neighbours.nearest_vectors(index, rotation, index.where("vec_id in (3, 7, 50)")).collect()
    ids, matrix = np.array([r[0] for r in rows[:-1]]), np.array([r[1] for r in rows[:-1]])
    for q in (3, 7, 50):
        apart = np.linalg.norm(matrix - matrix[q], axis=1)
        exact = [i for i in np.lexsort((ids, apart)) if i != q][:10]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == ids[exact].tolist()


def test_repeated_vectors_do_not_hide_farther_neighbours(spark):
    matrix = np.random.default_rng(2).normal(size=(300, 64))
    matrix[1] = matrix[0] + 0.001
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    table = spark.createDataFrame(rows + [rows[1]] * 30, "vec_id long, embedding array<double>").coalesce(1)
    index, rotation = neighbours.index_vectors(table)
    found = neighbours.nearest_vectors(index, rotation, index.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == np.argsort(np.linalg.norm(matrix - matrix[0], axis=1), kind="stable")[1:11].tolist()


@pytest.mark.parametrize("url, expected", [
    ("http://A.Example.org/es/x?y", ("a.example.org", "/es/x", "example.org/es/", "block")),
    ("http://example.org/en/12", ("example.org", "/en/12", "example.org/en/1", "block")),
    ("http://b.org/es/", ("b.org", "/es/", "org/", "allow")),
    ("http://notexample.com/de/#a", ("notexample.com", "/de/", "com/de/", "block")),
    ("http://x.net?a://b", ("x.net", "", None, "allow")),
    ("x.org/a", ("", "", None, "allow")),
    (None, ("", "", None, "allow")),
])
def test_url_rules(spark, url, expected):
    row = url_filter.judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string")).first()
    assert tuple(row)[1:] == expected


def test_context_limits(spark):
    table = token_lengths.context_limits(spark.createDataFrame([(0, 1), (3, 2), (5, 1)], "length long, documents long"))
    assert [(r.length, r.fitting, r.longer, r.tokens_kept, r.tokens) for r in table.orderBy("length").collect()] == [(0, 1, 3, 0, 11), (3, 3, 1, 9, 11), (5, 4, 0, 11, 11)]


def test_white_space_of_any_length_is_encoded():
    merges = [b"  ", b"    ", b" a", b"ab", b" ab", b"\n\n", b" \n"]
    encoder = token_lengths.Encoder({bytes([k]): k for k in range(256)} | {x: 256 + k for k, x in enumerate(merges)})
    for gap in (" ", "\n", " \n", "\t \u3000"):
        for text in ("{}", "ab{}ab", "{}ab", "ab{}", "a{}b{}\x1cab c"):
            text = text.replace("{}", gap * 1100)
            assert encoder.count(text) == len(encoder.words.encode_ordinary(text))
    assert encoder.count("ab" + " " * 2_000_001 + "ab") == 500_002
    assert encoder.count("a" * 2_000_000) == encoder.count("1" * 2_000_000) == encoder.count("-" * 2_000_000) == 2_000_000


def test_lengths_count_every_document(spark):
    table = docs(spark, "ab ab", "ab ab", "", None, "a", *["abc"] * 3)
    found = token_lengths.count_lengths(table, {bytes([k]): k for k in range(256)}).collect()
    assert {r.length: r.documents for r in found} == {5: 2, 0: 2, 1: 1, 3: 3}
    assert token_lengths.count_lengths(table.limit(0), {bytes([k]): k for k in range(256)}).collect() == []


def test_byte_pairs_are_counted_across_pieces(monkeypatch):
    monkeypatch.setattr(quality, "PIECE_BYTES", 7)
    texts = ["", "abcabcabcabcabcabc", "x", "", "hello wörld", "ab"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found = quality.pair_counts(data, np.cumsum([0] + [len(t.encode()) for t in texts]))
    for row, text in zip(found, texts):
        expected = np.zeros(quality.FEATURES)
        for a, b in zip(text.encode(), text.encode()[1:]):
            expected[quality._slot[a << 8 | b]] += 1
        assert (row == expected).all()


def test_repetitions_match_a_plain_count():
    texts = ["", "a b a b a b a", "x", "x x x", " ", "b a c " * 9, "b"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    # Words of neighbouring texts are never compared.
    found = quality.repetitions(data, np.cumsum([0] + [len(t) for t in texts]))
    for row, words in zip(found, map(str.split, texts)):
        assert list(row) == [sum(x == y for x, y in zip(words, words[k:])) for k in range(1, quality.REACH + 1)]


def test_conversations_match_plain_search_for_prefixes(spark):
    # Made-up chat turns.
    rng = np.random.default_rng(5)
    logged = {0: ["x"] * 700, 1: ["x"] * 256, 2: ["x"] * 600 + ["y"]}
    for k in range(3, 60):
        logged[k] = [str(t) for t in rng.integers(0, 2, rng.integers(1, 6))]
    rows = [(c, t, "user" if t % 2 == 0 else "bot", x) for c, turns in logged.items() for t, x in enumerate(turns)]
    shown = lambda turns: "".join(f"<|im_start|>{'user' if t % 2 == 0 else 'bot'}\n{x}<|im_end|>\n" for t, x in enumerate(turns))
    whole = {c: x for c, x in logged.items() if not any(len(y) > len(x) and y[: len(x)] == x or y == x and d < c for d, y in logged.items())}
    expected = {c: (sum(y == x for y in logged.values()), len(x), shown(x)) for c, x in whole.items()}
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.render_conversations(table).collect()
    assert len(found) == len(expected) and {r.conv_id: (r.copies, r.n_turns, r.text) for r in found} == expected
    assert chat.render_conversations(table.limit(0)).collect() == []


def test_only_whole_conversations_are_rendered(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes <|im_end|>"), (3, 0, "user", "hi"), (3, 1, "bot", "no"), (3, 1, "bot", "no"), (4, 0, "user", "hi"), (4, 1, "bot", "no"), (5, None, None, None)]
    found = {r.conv_id: (r.copies, r.text) for r in chat.render_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {2, 3, 5}
    assert found[3] == (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>bot\nno<|im_end|>\n")
    assert "yes < |im_end|>" in found[2][1]


def test_mixing_keeps_budgets(spark):
    rows = [(i, "a b c d", "en" if i % 2 else None, "x" if i < 300 else "y") for i in range(400)] + [(900, None, "en", "x"), (901, " ", "en", "x")]
    table = mixing.with_domain(spark.createDataFrame(rows, DOCS), crawls=("x",))
    chosen = mixing.mix(table, {"domain": {"crawl": 1.0, "curated": 1.0}}, share=0.5, epochs=3).groupBy("domain").sum("n_tokens").collect()
    assert {r[0]: r[1] for r in chosen} == {"crawl": 400, "curated": 400}
    short = mixing.mix(table, {"domain": {"crawl": 0.01, "curated": 1.0}}, share=1.0, epochs=2).groupBy("domain").sum("n_tokens").collect()
    assert {r[0]: r[1] for r in short} == {"crawl": 800, "curated": 800}  # curated text runs out after two epochs


def test_pipeline_keeps_repeated_and_unnamed_documents_once(spark, scratch):
    texts = [prose(k, 40) for k in range(8)]
    rows = [(5, texts[0]), (5, texts[0]), (5, texts[0]), (3, texts[1]), (2, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3])]
    rows += [(None, texts[4]), (None, texts[4]), (None, texts[5]), (None, texts[6]), (8, None), (8, None)]
    spark.createDataFrame([(i, t, "en", "a") for i, t in rows], DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("1", texts[6])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    expected = [(5, texts[0]), (2, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[4]), (None, texts[5])]
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "text", "lang", "source", "epoch"]
    assert sorted((r.text, r.doc_id, r.epoch) for r in found.collect()) == sorted((t, i, 1) for i, t in expected)
    apart = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert apart.where("text is null").count() == 1


def test_revisits_take_the_latest_earlier_body(spark):
    tag = lambda v: [("ETag", v), ("Content-Type", "text/html")]
    rows = [
        (1, "http://www.a.org/p/", "2025-01-01 00:00:00", 200, tag('"1"'), "old"),
        (2, "https://a.org/p#x", "2025-01-03 00:00:00", 200, tag('"2"'), "new"),
        (3, "http://A.org/p", "2025-01-03 00:00:00", 304, tag('"1"'), None),
        (4, "http://a.org/p", "2025-01-04 00:00:00", 304, [("ETag", 'W/"2"'), ("Content-Type", "none"), ("Age", "3")], None),
        (5, "http://a.org/p", "2025-01-05 00:00:00", 304, tag('"1"'), None),
        (6, "http://a.org/p", "2025-01-05 00:00:00", 304, None, None),
        (7, None, None, 304, None, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, date string, status int, headers array<struct<name:string,value:string>>, body string")
    found = {r.record_id: r for r in revisits.resolve_revisits(table.withColumn("date", table.date.cast("timestamp"))).collect()}
    assert {k: (r.outcome, r.body) for k, r in found.items()} == {
        3: ("resolved", "old"), 4: ("resolved", "new"), 5: ("changed", None), 6: ("unverified", None), 7: ("missing", None)
    }
    assert {h.name: h.value for h in found[4].headers} == {"Content-Type": "text/html", "ETag": 'W/"2"', "Age": "3"}
