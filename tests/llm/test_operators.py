"""Corpus operators on small tables. All texts, secrets and personal data are made up for the tests."""

import base64
import gzip
import random
import tracemalloc
import zlib
from html import escape
from importlib.resources import files
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aislelens.llm import (decontamination, histogram_shards, licenses, mixing, near_duplicates, personal_data,
                           quality_classifier, quality_rules, repeated_spans, secrets)

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 9))) for _ in range(words))


def table(spark, texts, **more):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).withColumns({k: F.lit(v) for k, v in more.items()})


@pytest.fixture
def odd(spark):
    """Null, empty and blank texts, nulls in other columns, a repeated row and columns with taken names."""
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n ", "en", "a", 3), (4, prose(1), None, "b", 9),
            (4, prose(1), None, "b", 9), (5, prose(1), "fr", None, 9), (6, "word", "fr", "b", 4)]
    names = ("shard", "slot", "counts", "topic_", "kept", "node", "band", "match", "similarity", "probability")
    return spark.createDataFrame(rows, COLUMNS).withColumns({n: F.lit(7) for n in names})


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int, toxic int")


def items(spark, texts=()):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


OPERATORS = {
    "quality_classifier": lambda s, d: quality_classifier.score_documents(d, labels(s)),
    "histogram_shards": lambda s, d: histogram_shards.histogram_shards(d),
    "quality_rules": lambda s, d: quality_rules.keep_good_text(d, labels(s)),
    "personal_data": lambda s, d: personal_data.personal_spans(d),
    "decontamination": lambda s, d: decontamination.leaked_items(d, items(s, [prose(1, 40), None, ""])),
    "secrets": lambda s, d: d.select(secrets.find_secrets("text")),
    "near_duplicates": lambda s, d: near_duplicates.near_duplicate_classes(d),
    "repeated_spans": lambda s, d: repeated_spans.without_repeats(d),
    "mixing": lambda s, d: mixing.mixed_documents(d),
}
ROWS_OF_ODD = {"quality_classifier": 7, "histogram_shards": 7, "quality_rules": 3, "personal_data": 0,
               "decontamination": 3, "secrets": 7, "near_duplicates": 7, "repeated_spans": 7, "mixing": 7}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, odd, name):
    assert OPERATORS[name](spark, odd).count() == ROWS_OF_ODD[name]
    assert OPERATORS[name](spark, odd.limit(0)).count() == 0


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = prose(5, 200).split()
    texts = [" ".join(base), " ".join([*base[:100], "changed", *base[101:]]), " ".join(base), prose(6, 200),
             " ".join(base[:100]) + " " + prose(7, 100)]
    got = near_duplicates.near_duplicate_classes(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.class_id for r in got] == [0, 0, 0, 3, 4]
    assert [r.kept for r in got] == [True, False, False, True, True]


def test_no_link_is_lost_in_a_large_group_of_loosely_similar_texts(spark, monkeypatch):
    """The classes are those of a comparison of all pairs, also where a band is cut into many blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 1 << 14)
    draw, base, texts = random.Random(3), prose(20, 150).split(), []
    for i in range(90):
        words = list(base)
        for at in draw.sample(range(150), draw.randint(1, 5)):
            words[at] = f"new{i}"
        texts.append(words)
    shingles = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    expected = list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    got = near_duplicates.near_duplicate_classes(table(spark, map(" ".join, texts))).orderBy("doc_id").collect()
    assert [r.class_id for r in got] == expected
    assert 1 < len(set(expected)) < 90


def test_members_of_bands_are_never_broadcast(spark):
    signed = spark.range(3).selectExpr("id AS node", "array(id, 7L) AS bands", "10 AS n_bytes")
    members = near_duplicates.members_of_shared_bands(signed)
    assert sorted(map(tuple, members.collect())) == [(7, 0, 10, 0), (7, 1, 10, 0), (7, 2, 10, 0)]
    assert "Broadcast" not in members._jdf.queryExecution().toString()


def test_a_leaked_item_is_found_in_other_case_and_with_a_changed_word(spark):
    item = prose(8, 60).split()
    changed = " ".join([*item[:30], "other", *item[31:]]).upper()
    texts = [f"{prose(9)} {changed}. {prose(10)}", prose(11), " ".join(item[:20])]
    found = decontamination.leaked_items(table(spark, texts), items(spark, [" ".join(item), prose(12, 30)])).collect()
    assert [(r.doc_id, r.item_id, r.first_word) for r in found] == [(0, 0, 120)]


def test_shortened_and_extended_items_are_found_inside_documents(spark):
    short, long = prose(70, 60), prose(71, 200)
    words = long.split()
    texts = [f"{prose(72)} {' '.join(short.split()[:51])} {prose(73)}",
             f"{prose(74)} {' '.join(words[:100])} {prose(75, 30)} {' '.join(words[100:])} {prose(76)}",
             f"{prose(77)} {' '.join(short.split()[:44])} {prose(78)}"]
    got = decontamination.leaked_items(table(spark, texts), items(spark, [short, long])).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.words) for r in got] == [(0, 0, 120, 51), (1, 1, 120, 230)]
    assert [r.similarity for r in got] == pytest.approx([47 / 56, 192 / 230])


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    texts = [prose(i, 5 + i % 90) for i in range(600)] + [prose(1)] * 300
    got = histogram_shards.histogram_shards(table(spark, texts), 4).select("shard", "slot", "text").collect()
    sizes = [sum(len(r.text) + 1 for r in got if r.shard == i) for i in range(4)]
    assert max(sizes) - min(sizes) < 0.06 * sum(sizes) / 4
    for i in range(4):
        own = sorted(r.slot for r in got if r.shard == i)
        assert own == list(range(len(own)))


def test_binomial_bound_matches_direct_sums():
    # With 100 good texts and none rejected, 0.95 ** 100 = 0.0059.
    assert quality_rules.false_rejection_excluded(0, 100, 0.05, 0.006)
    assert not quality_rules.false_rejection_excluded(0, 100, 0.05, 0.0059)
    assert not quality_rules.false_rejection_excluded(0, 0, 0.05, 0.5)


def test_rules_learn_to_reject_symbols_and_keep_good_text(spark):
    texts = [prose(i) if i % 4 else prose(i).replace(" ", "## ") for i in range(400)]
    docs = table(spark, texts)
    known = labels(spark, [(i, int(i % 4 > 0), 0) for i in range(300)])
    kept = {r.doc_id for r in quality_rules.keep_good_text(docs, known).collect()}
    assert kept == {i for i in range(400) if i % 4}


def join_inputs(plan) -> list[list[str]]:
    """The column names of every input of every join in an optimized plan."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    own = [[x.output().apply(i).name() for i in range(x.output().size())] for x in children] if plan.nodeName() == "Join" else []
    return own + [names for x in children for names in join_inputs(x)]


def test_rules_join_labels_with_findings_and_never_with_texts(spark, monkeypatch):
    inputs, settle = [], quality_rules.settle

    def watched(df):
        inputs.extend(join_inputs(df._jdf.queryExecution().optimizedPlan()))
        return settle(df)

    monkeypatch.setattr(quality_rules, "settle", watched)
    quality_rules.keep_good_text(table(spark, [prose(i) for i in range(20)]), labels(spark, [(i, 1, 0) for i in range(20)]))
    assert inputs and not any("text" in names for names in inputs)


def test_rules_learn_bad_terms_and_keep_their_promise_together(spark):
    """Made-up insults of two languages are learned from labels; texts that hold one are rejected also without a label."""
    insults = {"en": "zounderkite", "de": "dösbaddel"}
    rows = []
    for i in range(2400):
        lang, words = ("en", "de")[i % 2], prose(i, 60).split()
        if i % 6 < 2:
            words[i % 50] = f"{insults[lang].title()}!"
        rows.append((i, " ".join(words), lang, "s", 0))
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = {r.doc_id for r in quality_rules.keep_good_text(docs, labels(spark, [(i, 1, int(i % 6 < 2)) for i in range(2000)]))
            .collect()}
    assert kept == {i for i in range(2400) if i % 6 >= 2}


def test_a_step_is_certified_for_all_rules_together():
    # Rejected by 0, 1, 2 and 3 steps: the last step rejects 6% of good texts, the second 1%.
    assert quality_rules.choose_step([940, 50, 10, 0], [10, 500, 480, 10], 0.05, 0.05) == 1
    assert quality_rules.choose_step([20, 0, 0, 0], [0, 0, 0, 20], 0.05, 0.05) is None


def test_secrets_behind_layers_are_placed_at_the_outermost_one(spark):
    secret = "password=hunter2hunter2"
    layers = [secret, base64.b64encode(secret.encode()).decode(), quote(secret, safe="").replace("h", "%68"),
              base64.b64encode(gzip.compress(base64.b64encode(secret.encode()))).decode(),
              "".join(f"\\u{ord(c):04x}" for c in secret)]
    got = table(spark, [f"é {x} end" for x in layers]).select("doc_id", secrets.find_secrets("text").alias("x")).orderBy(
        "doc_id").collect()
    assert [r.x.spans for r in got] == [f"assign:2:{2 + len(x)}" for x in layers]
    assert [r.x.n_assign for r in got] == [1, 0, 0, 0, 0]


def test_secrets_at_the_end_of_long_layers_and_across_escapes(spark):
    def packed(text, pack=gzip.compress):
        return base64.b64encode(pack(text.encode())).decode()

    secret = 'password = "hunter2hunter2"'
    texts = [packed("é word " * 3_000_000 + secret), packed("ab " * (secrets.PIECE // 3 - 3) + secret),
             packed("x-token: abcdef123456", bytes), 'password\\u003d"hunter2222', "token%3A hunter2222",
             base64.b64encode(gzip.compress(b"one ") + gzip.compress(secret.encode())).decode()]
    got = table(spark, [f"é {x} end" for x in texts]).select("doc_id", secrets.find_secrets("text").alias("x")).orderBy(
        "doc_id").collect()
    assert [r.x.spans for r in got] == [f"assign:2:{2 + len(x)}" for x in texts]


def spans_of(text):
    return secrets.in_order(secrets.hidden_secrets(text))


@pytest.mark.parametrize("width", [64, 76])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_secrets_in_wrapped_base64(width, pack):
    for words in range(20, 60):
        data = base64.b64encode(pack(f"{prose(words, words)} password=hunter2hunter2 {prose(1, 9)}".encode())).decode()
        lines = "\n  ".join(data[i:i + width] for i in range(0, len(data), width))
        assert spans_of(f"-----BEGIN KEY-----\n  {lines}\n-----END KEY-----") == f"assign:22:{22 + len(lines)}"


def test_layers_of_very_long_words_need_little_memory():
    """Half a gigabyte comes out of a text of under a megabyte, as one word, around a secret across two pieces."""
    pack, parts = zlib.compressobj(9), []
    block, secret = b"x" * (1 << 20), b"password=hunter2hunter2"
    for i in range(512):
        parts.append(pack.compress(block[:-9] + secret + block[:-14] if i == 300 else block))
    text = base64.b64encode(b"".join(parts) + pack.flush()).decode()
    tracemalloc.start()
    found = spans_of(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == f"assign:0:{len(text)}"
    assert peak < 40 * secrets.PIECE


def test_long_encoded_words_inside_compressed_layers_are_decoded_across_pieces():
    secret = "é word " * 300_000 + "token: hunter2hunter2"
    noise = "".join(random.Random(1).choices("GHIJKLMNOPQRSTUV", k=3_000_000))
    for inner in (secret.encode(), gzip.compress(f"{noise} {secret}".encode())):
        text = base64.b64encode(gzip.compress(b"a b " + base64.b64encode(inner))).decode()
        assert spans_of(text) == f"assign:0:{len(text)}"


def test_labels_before_known_numbers_lead_to_unknown_ones(spark):
    texts = [f"call mobile: +1(555)010-{1000 + i} now" for i in range(20)] + ["call mobile: 0555-0199 now", "page: 0555-0199"]
    found = personal_data.personal_spans(table(spark, texts))
    assert found.where("by_format").count() == 20
    assert [(r.kind, r.start, r.end) for r in found.where("not by_format").collect()] == [("phone", 13, 22)]


def test_numbers_found_by_their_context_admit_new_patterns(spark):
    """Numbers of other formats are found whole; those found behind one word make another word a pattern."""
    local = ["020 7946 0958", "0171 555 0123", "(0171) 555-0199", "0171/5550144", "0171.555.0155", "020 7946 0111"]
    texts = ([f"my mobile: +1 (555) 010-{1000 + i}, bye" for i in range(40)] + [f"my mobile: {x}, bye" for x in local]
             + [f"Rufnummer {x}." for x in [*local, "030 555 0177"]] + [f"order 55501{i:02}" for i in range(9)])
    docs = table(spark, texts)
    spans = personal_data.personal_spans(docs).where("not by_format").join(
        docs.select("text", personal_data.text_key(F.col("text")).alias("node")), "node")
    found = {(r.kind, r.text[r.start:r.end]) for r in spans.collect()}
    assert found == {("phone", x) for x in [*local, "030 555 0177"]}
    assert spans.count() == 13


@pytest.mark.parametrize("group_rows", [5000, 1])
def test_repeated_bytes_match_a_direct_search(spark, monkeypatch, group_rows):
    """The bytes are the same when grams with several strings are spread over all tasks."""
    monkeypatch.setattr(repeated_spans, "GROUP_ROWS", group_rows)
    passage = prose(20, 60)
    texts = [prose(21) + passage, passage[50:] + prose(22), passage, passage, "ab" * 300, prose(23), "é" * 150]
    data = [t.encode() for t in texts]
    starts = {}
    for d, b in enumerate(data):
        for i in range(len(b) - 199):
            starts.setdefault(b[i:i + 200], []).append((d, i))
    gone = [set() for _ in data]
    for places in starts.values():
        for d, i in places if len(places) > 1 else ():
            gone[d].update(range(i, i + 200))
    got = repeated_spans.without_repeats(table(spark, texts)).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in got] == [bytes(x for i, x in enumerate(b) if i not in g) for b, g in zip(data, gone)]


def test_index_levels_double(spark):
    index = repeated_spans.SuffixLevels()
    batch = spark.createDataFrame([(1, 0, 5, 11, 12)], "doc_id long, first long, last long, gram long, string long")
    sizes = []
    for _ in range(5):
        index.add(batch)
        sizes.append([size for size, _ in index.levels])
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert [r.times for r in index.matches().collect()] == [5]


def test_raked_shares_meet_their_targets(spark):
    rows = [(i, "x" * (40 + i % 50), "en" if i % 3 else "fr", "a" if i % 5 else "b", i % 2) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic int")
    target = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, source_target double")
    mixed = mixing.mixed_documents(docs, targets={"source": target})
    sums = {r.source: r.t for r in mixed.groupBy("source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("t"))
            .collect()}
    assert sums["a"] == pytest.approx(sums["b"], rel=0.01)
    assert mixed.agg(F.max("probability")).first()[0] == pytest.approx(1)


def test_a_rare_source_does_not_shrink_the_others(spark):
    rows = [(i, "x" * 400, "en" if i % 3 else "fr", "a" if i % 5 else "b", i % 2) for i in range(9000)]
    rows.append((9000, "", None, None, 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic int")
    drawn = {r.source: r for r in mixing.mixed_documents(docs).groupBy("source").agg(
        F.avg("probability").alias("p"), F.sum(F.col("tokens") * F.col("probability")).alias("t")).collect()}
    assert sum(r.t for r in drawn.values()) == pytest.approx(mixing.BUDGET * 900_001, rel=0.01)
    assert drawn["a"].p > 0.6 and drawn["b"].p > drawn["a"].p
    assert drawn[None].p == pytest.approx(1, abs=0.01)


def test_pages_inherit_the_licence_of_the_nearest_directory(spark):
    def page(title, body=""):
        return f"<title>{title}</title><p>{body}</p>"

    pages = spark.createDataFrame([
        (1, "http://x.org/a/license", page("Released under the MIT License.")), (2, "http://x.org/a/b/c", page("t")),
        (3, "http://x.org/d", page("t")), (4, "http://x.org/a/e", page("t", "Licensed under CC BY-NC 4.0.")),
        (5, None, None)], "page_id long, url string, html string")
    got = licenses.licensed_pages(pages).orderBy("page_id").collect()
    assert [(r.license, r.source) for r in got] == [
        ("MIT", "notice"), ("MIT", "directory"), (None, "none"), ("CC-BY-NC-4.0", "notice"), (None, "none")]


def test_full_licence_texts_are_known_and_handed_down(spark):
    folder = files(licenses.__package__) / "license_texts"
    names = ["MIT", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0"]
    rows = []
    for i, name in enumerate(names):
        text = escape((folder / f"{name}.txt").read_text()).replace("<year>", "2020")
        body = f"<pre>{text}</pre>" if i % 2 else "<p>" + text.replace("\n\n", "</p><p>") + "</p>"
        rows += [(2 * i, f"http://x.org/{i}/LICENSE", f"<title>LICENSE</title>{body}"),
                 (2 * i + 1, f"http://x.org/{i}/a/b", f"<title>t</title><p>{prose(i)}</p>")]
    rows.append((99, "http://x.org/9/a", f"<title>t</title><p>The licence of {prose(99)}</p>"))
    got = licenses.licensed_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id")
    assert [r.license for r in got.collect()] == [name for name in names for _ in range(2)] + [None]


def test_classifier_separates_held_out_documents(spark):
    texts = [prose(i, 60) + (" spam offer spam" if i % 2 else " calm report") for i in range(400)]
    known = labels(spark, [(i, int(i % 2 == 0), 0) for i in range(300)])
    got = quality_classifier.score_documents(table(spark, texts), known).where("doc_id >= 300").collect()
    assert sum(r.kept == (r.doc_id % 2 == 0) for r in got) >= 95


def test_stages_return_the_columns_of_documents(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, base).columns == docs.columns
    result = corpus_pipeline.run(spark, base)
    assert 0 < result.count() < docs.count()
    assert result.columns == [*docs.columns, "shard", "slot"]
