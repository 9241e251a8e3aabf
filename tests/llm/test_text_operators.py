"""Training-text operators on small made-up rows, against plain-Python readings of their rules."""

import gzip
import json
import math
import random
import re
import string
import time
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from quotaflow.llm import byte_bpe, decontamination, embedding_dedup, jaccard_join, language_mix, quality, secret_scan, suffix_tree, web_archive
from quotaflow.llm.words import BETWEEN_SPACES, LETTERS_AND_DIGITS, words_of

TEXT = "doc_id bigint, text string"
#: Made-up vocabulary.
WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("alo", "iru", "enta", "osk")]


def sentence(seed, length):
    return " ".join(random.Random(seed).choices(WORDS, k=length))


@pytest.mark.parametrize(("word_bytes", "pattern"), [(BETWEEN_SPACES, r"[^\x20\x09-\x0D]+"), (LETTERS_AND_DIGITS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_are_those_of_the_pattern(word_bytes, pattern):
    draw = random.Random(1)
    texts = ["".join(draw.choices(" \n\tabAB1.é漢😀\x00-", k=draw.randint(0, 40))) for _ in range(300)] + [None, "x" * 3_000_000, "a b"]
    words = words_of(pa.array(texts, pa.string()), word_bytes)
    known = {}
    for i, text in enumerate(texts):
        expected = re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        own = words.hashes[words.bounds[i] : words.bounds[i + 1]].tolist()
        assert len(own) == len(expected)
        for word, value in zip(expected, own, strict=True):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


def test_tokens_equal_an_independent_encoder_and_decode_back(spark):
    ranks = byte_bpe.read_ranks()
    model = byte_bpe.serialise_model(ranks)
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(2)
    texts = [None, "", "It's  two\n\n lines ", "a" * 50_000, "漢字 😀 ½ ١٢", "\x1c \x85x　 y"]
    texts += ["".join(draw.choices(" \n'stre!1é\xa0漢", k=12)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), TEXT)
    for row in byte_bpe.decode(byte_bpe.encode(rows, model), model).collect():
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_passages_of_items_are_found(spark):
    item = sentence(3, 14)
    words = item.split()
    near = [*words[:4], "zzz", *words[4:]]
    texts = [(1, f"Start {item.upper()}, end"), (2, " ".join(near)), (3, sentence(4, 50)), (4, None), (4, ""), (5, "lone")]
    index = decontamination.store_index(decontamination.build_index(spark.createDataFrame(texts, TEXT)))
    items = spark.createDataFrame([(7, item), (8, "Lone!"), (9, None), (10, "...")], "item_id bigint, text string")
    found = decontamination.find_passages(index, items, slack=1)
    exact = {(r.id, r.item_id, r.start, r.end) for r in found.where("gap = 0").collect()}
    assert exact == {(1, 7, 1, 15), (5, 8, 0, 1), (2, 7, 5, 15)}
    assert {r.id for r in found.where("gap = 1").collect()} == {2}
    counts = sorted((r.id, r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(index, found).collect())
    assert counts == [(1, 16, 14, [7]), (2, 15, 10, [7]), (3, 50, 0, []), (4, 0, 0, []), (4, 0, 0, []), (5, 1, 1, [8])]


def test_one_word_items_remove_no_documents(spark, tmp_path):
    item = sentence(3, 14)
    spark.createDataFrame([(1, item), (2, "Paris")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, f"Start {item} end"), (2, "They went to Paris by train")], TEXT)
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [2]


def test_similar_documents_link_through_others(spark):
    base = sentence(5, 300).split()
    chain = [" ".join(["new"] * k + base[k:]) for k in (0, 30, 60)]
    rows = [(10, chain[0]), (11, chain[1]), (9, chain[2]), (12, chain[0].upper()), (13, sentence(6, 300)), (14, ""), (15, None), (16, "two words"), (17, "Two  words")]
    found = {r.id: (r.n_shingles, r.component) for r in jaccard_join.link_documents(spark.createDataFrame(rows, TEXT)).collect()}
    sets = [{tuple(text.split()[i : i + 5]) for i in range(296)} for text in chain]
    assert len(sets[0] & sets[1]) / len(sets[0] | sets[1]) >= 0.8 > len(sets[0] & sets[2]) / len(sets[0] | sets[2])
    assert {key: value[1] for key, value in found.items()} == {10: 9, 11: 9, 9: 9, 12: 9, 13: 13, 14: 14, 15: 15, 16: 16, 17: 16}
    assert found[14][0] == found[15][0] == 0 and found[16][0] == 1


def test_vectors_link_as_by_brute_force(spark):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(20, 12))
    vectors = [*(centres[draw.integers(20, size=200)] + draw.normal(scale=0.3, size=(200, 12)))]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, vectors[0].tolist()), (901, None), (902, [0.0] * 12), (903, [float("nan")] * 12), (904, [])]
    units = np.array([v / np.linalg.norm(v) for v in [*vectors, vectors[0]]])
    close = units @ units.T >= 0.9
    ids = [*range(200), 900]
    found = {r.id: (r.n_links, r.component) for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    reach = close.copy()
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    assert found == {i: (int(close[k].sum()) - 1, ids[int(reach[k].argmax())]) for k, i in enumerate(ids)} | {i: (0, i) for i in (901, 902, 903, 904)}


def test_vectors_of_each_length_link_among_themselves(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "FITTED_AXES", 3)
    draw = np.random.default_rng(8)
    rows = [(100 * size + i, (np.arange(1, size + 1) + draw.normal(scale=0.01, size=size)).tolist()) for size, n in ((2, 4), (5, 3), (9, 1)) for i in range(n)]
    found = {r.id: (r.n_links, r.component) for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert found == {200 + i: (3, 200) for i in range(4)} | {500 + i: (2, 500) for i in range(3)} | {900: (0, 900)}


def test_vectors_are_not_exchanged_again_for_each_tile_they_meet(spark, monkeypatch):
    plans, write = {}, embedding_dedup.staged

    def staged(table, job, **options):
        plans[job] = table._jdf.queryExecution().executedPlan().toString()
        return write(table, job, **options)

    monkeypatch.setattr(embedding_dedup, "staged", staged)
    monkeypatch.setattr(embedding_dedup, "TILE", 5)
    angles = np.arange(60) * 0.2
    rows = [(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles)]
    found = {r.id: r.n_links for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    close = np.cos(angles[:, None] - angles[None]) >= 0.9
    assert found == dict(enumerate((close.sum(1) - 1).tolist()))
    assert "Exchange" not in plans["vector-links"]


def test_copies_leave_no_short_or_blank_lines(spark):
    docs = spark.createDataFrame([(1, "Short\n\nlines", 12), (2, "Short\n\nlines", 12)], TEXT + ", n_chars bigint")
    assert [r.doc_id for r in corpus_pipeline.cut_repeated_lines(spark, docs, "").collect()] == [1]


def test_secrets_are_found_by_form_and_by_entropy(spark):
    # credentials made up for this test
    key, value = "AKIA" + "Z9" * 8, "q7Rz0Lm3Xv9Tb2Kd8WpY"
    text = f'é {key} API_key = "{value}" token=abc see {value} and word-with-example-{value}'
    (row,) = secret_scan.find_secrets(spark.createDataFrame([(1, text)], TEXT)).collect()
    found = {(secret_scan.KINDS[s.kind], text[s.start : s.end]) for s in row.secrets}
    assert {("access", key), ("assign", f'API_key = "{value}'), ("entropy", value)} <= found
    assert not any("example" in part for _, part in found)
    empty = secret_scan.find_secrets(spark.createDataFrame([(1, None), (2, "")], TEXT)).collect()
    assert [r.secrets for r in empty] == [[], []]


def test_entropy_windows_equal_counting_each_anew(spark):
    # strings made up for this test: a random part between repeated characters
    draw = random.Random(10)
    values = ["a" * draw.randint(0, 30) + "".join(draw.choices(string.ascii_lowercase[:draw.randint(8, 26)] + "59", k=draw.randint(20, 60))) + "b" * draw.randint(0, 30) for _ in range(200)]
    size, limit = secret_scan.WINDOW, secret_scan.ENTROPY_LIMITS["^[0-9a-z]+$"]

    def entropy(part):
        return -sum(n / size * math.log2(n / size) for n in Counter(part).values())

    expected = {}
    for i, value in enumerate(values):
        high = [start for start in range(len(value) - size + 1) if entropy(value[start : start + size]) >= limit]
        expected[i] = [(high[0], high[-1] + size)] if high else []
    rows = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(values)), TEXT)).collect()
    found = {r.doc_id: [(s.start, s.end) for s in r.secrets if secret_scan.KINDS[s.kind] == "entropy"] for r in rows}
    assert found == expected and 0 < sum(map(len, found.values())) < 200


@pytest.mark.parametrize("symbols", [string.digits, "0123456789ABCDEF", string.digits + string.ascii_uppercase, string.digits + string.ascii_lowercase, string.digits + string.ascii_letters, string.ascii_letters])
def test_random_strings_of_each_class_are_found(spark, symbols):
    # random strings made up for this test
    draw = random.Random(9)
    rows = [(i, "".join(draw.choices(symbols, k=20))) for i in range(5000)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, TEXT)).where(F.exists("secrets", lambda span: span["kind"] == secret_scan.KINDS.index("entropy")))
    assert found.count() >= 4925


def test_mixed_languages_get_shares(spark):
    one, two = "abad cadab bacca dabac".split(), "ozul uzolo luzzo zolu".split()
    rows = [(i, " ".join(random.Random(i).choices(words, k=60)), name) for i in range(40) for words, name in ((one, "aa"), (two, "oo"))]
    model = language_mix.fit_languages(spark.createDataFrame(rows, TEXT + ", lang string"))
    texts = [(1, " ".join(one * 9)), (2, " ".join(one * 20 + two * 10)), (3, "12 ."), (4, None), (5, "C."), (6, "o")]
    found = {r.doc_id: [(x.language, round(x.share, 1)) for x in r.languages] for r in language_mix.infer_languages(spark.createDataFrame(texts, TEXT), model).collect()}
    assert [share for _, share in found[5] + found[6]] == [1.0, 1.0]
    assert found[1] == [("aa", 1.0)] and found[3] == found[4] == []
    assert [name for name, _ in found[2]] == ["aa", "oo"] and 0.5 < found[2][0][1] < 0.8


def test_quality_is_learned_from_labels(spark):
    rows = [(i, sentence(i, 40) if i % 3 else "*** " * 40 + sentence(i, 10)) for i in range(300)] + [(900, None), (901, "")]
    texts = spark.createDataFrame(rows, TEXT)
    labels = texts.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in quality.score_quality(texts, quality.fit_quality(texts, labels)).collect()}
    assert all((scores[i] > 0.5) == bool(i % 3) for i in range(200, 300))
    assert 0 <= scores[900] == scores[901] <= 1


def test_suffix_tree_beats_single_words(spark):
    rows = [(i, " ".join(["alo", "iru", "enta"][(i + k) % 3] for k in range(30)), i % 4 == 0) for i in range(80)] + [(90, None, False), (91, "never seen", True)]
    scored = {r.id: r for r in suffix_tree.score_texts(spark.createDataFrame(rows, TEXT + ", held_out boolean"), "held_out").collect()}
    assert all(scored[i].score > scored[i].base_score / 5 for i in range(0, 80, 4))
    assert (scored[90].n_tokens, scored[91].n_tokens, scored[91].n_known) == (1, 3, 1)


def test_suffix_tree_keeps_texts_without_any_frequent_word(spark):
    rows = spark.createDataFrame([(i, f"once{i} twice{i // 2}", i == 3) for i in range(4)], TEXT + ", held_out boolean").repartition(4)
    scored = {r.id: r for r in suffix_tree.score_texts(rows, "held_out").collect()}
    assert sorted(scored) == [0, 1, 2, 3] and scored[3].n_known == 2


def test_suffix_tree_shuffles_totals_but_no_texts(spark):
    rows = spark.createDataFrame([(i, f"own{i} shared words", i == 7) for i in range(40)], TEXT + ", held_out boolean").repartition(4)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        scored = suffix_tree.score_texts(rows, "held_out")
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.id for r in scored.collect()) == list(range(40))
    finally:
        spark.conf.set(name, before)
    assert plan.count("Exchange hashpartitioning") == 1
    assert not [table for table in spark.catalog.listTables() if table.name.startswith("quotaflow_staged")]


def test_suffix_tree_holds_rare_words_and_long_contexts(spark):
    # the last word follows from the one three before it
    rows = [(i, f"{a} alo iru {b}", False) for i in range(90) for a, b in (("enta", "osk"), ("balo", "biru"))] + [(100, "enta alo iru osk", True), (101, "enta alo iru biru", True)]
    draw = random.Random(8)
    rows += [(200 + i, " ".join(draw.choices(WORDS[:6], k=draw.randint(0, 30))), i % 5 == 0) for i in range(150)]
    texts = {key: ["", *text.split(), ""] for key, text, _ in rows if key >= 100}
    learned = [["", *text.split(), ""] for _, text, held_out in rows if not held_out]
    runs = Counter(tuple(words[i:j]) for words in learned for j in range(1, len(words) + 1) for i in range(max(0, j - suffix_tree.DEPTH - 1), j))
    runs[("",)] //= 2
    symbols = [run[0] for run in runs if len(run) == 1]

    def chance(context, word):
        if not context:
            return (runs[word,] + 1) / (sum(runs[x,] for x in symbols) + len(symbols) + 1)
        return (runs[*context, word] + 5 * chance(context[1:], word)) / (runs[context] + 5)

    @cache
    def state(context):
        words = [(chance(context, x), chance(context[1:], x)) for x in symbols]
        rest = [1 - sum(x) for x in zip(*words, strict=True)]
        return runs[context] >= suffix_tree.LEAST and runs[context] * sum(a * math.log(a / b) for a, b in [*words, rest]) >= suffix_tree.DIVERGENCE

    def score(words):
        total = 0
        for i in range(1, len(words)):
            contexts = [tuple(words[j:i]) for j in range(max(0, i - suffix_tree.DEPTH), i)]
            total += math.log10(chance(next((x for x in contexts if state(x)), ()), words[i]))
        return total

    found = {r.id: r for r in suffix_tree.score_texts(spark.createDataFrame(rows, TEXT + ", held_out boolean"), "held_out").collect() if r.id >= 100}
    assert {key: r.base_score for key, r in found.items()} == pytest.approx({key: sum(math.log10(chance((), word)) for word in texts[key][1:]) for key in found})
    assert all((r.n_tokens, r.n_known) == (len(texts[key]) - 1, sum(runs[word,] > 0 for word in texts[key][1:])) for key, r in found.items())
    scored = {key: r.score for key, r in found.items()}
    assert scored[100] > scored[101] + 0.5
    assert scored == pytest.approx({key: score(texts[key]) for key in scored})


def test_responses_give_linked_records(spark, tmp_path):
    html = "<html lang=en><title>A &amp; B</title><script>x</script><p>One<br>two &#233;</p><!-- no --></html>"
    pages = spark.createDataFrame([(1, "http://a.test/", html), (2, None, None)], "page_id bigint, url string, html string")
    responses = web_archive.responses_from_pages(pages, "2020-01-01T00:00:00Z")
    records = web_archive.derive_records(responses)
    found = {(r.refers_to, r.type): r for r in records.collect()}
    first = responses.where("target_uri is not null").first().record_id
    assert found[first, "conversion"].block == "One\ntwo é" and "title: A & B\r\n" in found[first, "metadata"].block
    assert len(found) == 4
    web_archive.write_archives(records, str(tmp_path / "warc"))
    read = {r.fields["warc-record-id"]: r for r in web_archive.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert {key: r.block for key, r in read.items()} == {r.record_id: r.block for r in found.values()}
    for r in found.values():
        fields = read[r.record_id].fields
        assert (fields["warc-refers-to"], fields["warc-source-digest"], json.loads(fields["warc-source-headers"])) == (r.refers_to, r.source_digest, r.source_headers)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_archived_responses_are_read(spark, tmp_path, pack):
    # an archive made up for this test, each record in a gzip member of its own
    html = "<title>Été</title><p>One</p>\r\n\r\n<p>Two</p>"

    def record(kind, name, block):
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\nWARC-Target-URI: http://a.test/{name}\r\nContent-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n".encode()

    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nSet-Cookie: a=1\r\nset-cookie: b=2: c\r\n\r\n"
    records = [record("warcinfo", "i", "software: none\r\n"), record("response", "a", http + html), record("request", "q", "GET / HTTP/1.1\r\n\r\n"), record("response", "b", http)]
    (tmp_path / ("a.warc" if pack is bytes else "a.warc.gz")).write_bytes(b"".join(map(pack, records)))
    responses = web_archive.responses_from_archives(web_archive.read_archives(spark, str(tmp_path)))
    found = {r.record_id: (r.target_uri, r.headers, r.payload) for r in responses.collect()}
    headers = {"content-type": "text/html", "set-cookie": "a=1, b=2: c"}
    assert found == {"<a>": ("http://a.test/a", headers, html), "<b>": ("http://a.test/b", headers, "")}
    texts = {r.refers_to: r.block for r in web_archive.derive_records(responses).where("type = 'conversion'").collect()}
    assert texts == {"<a>": "One\nTwo", "<b>": ""}


@pytest.mark.parametrize("piece", ["<script>a ", "<!-- a ", "<title>a ", "<title a ", "<p a ", "<b a ", "<html a "])
def test_unclosed_tags_run_to_the_end_of_the_page(spark, piece):
    pages = spark.createDataFrame([(1, "http://a.test/", "<p>Seen</p>" + piece * (1_000_000 // len(piece)))], "page_id bigint, url string, html string")
    started = time.monotonic()
    (row,) = web_archive.derive_records(web_archive.responses_from_pages(pages, "2020-01-01T00:00:00Z")).where("type = 'conversion'").collect()
    assert row.block == "Seen" and time.monotonic() - started < 20
