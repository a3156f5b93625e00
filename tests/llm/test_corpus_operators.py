"""Corpus operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costlake.llm import digests, language, line_dedup, mixing, near_copies, packing, quality, toxicity, url_filter, warc
from costlake.llm.sampling import labelled_texts
from costlake.session import scratch_path, ship_package

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string"


def documents(spark, texts, source=lambda i: f"s{i % 3}", lang=None):
    """Documents with two extra columns whose names the operators use themselves."""
    rows = [(i, t, lang(i) if lang else None, source(i), len(t or ""), 0.5, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts(seed=3, n=60):
    """Random prose with copies, near copies, shared lines, and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    line = lambda k: " ".join(rng.choices(words, k=k)) + "."
    shared = "This made-up line of more than forty characters is in many texts."
    texts = ["\n".join(line(rng.randint(3, 30)) for _ in range(rng.randint(1, 8))) for _ in range(n)]
    for i in range(0, n, 4):
        texts[i] += "\n \t" + (shared.upper() if i % 8 else shared) + "\r"
    texts += [texts[1], texts[1], texts[2] + " x", texts[3].replace(" ", "  "), texts[5] + "\n" + texts[5]]
    for k in range(12):
        copy = (texts[7] + " " + texts[9]).split(" ")
        for _ in range(k % 5):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    return [*texts, None, "", " \n\t", "one", "One", "a b", "é" * 50, "w " * 30_000]


def words_of(text):
    return [w for w in re.split(r"[\x20\x09-\x0d]+", text or "") if w]


def test_near_copies_equal_brute_force(spark):
    texts = made_up_texts()
    found = {r.doc_id: r for r in near_copies.near_copy_groups(documents(spark, texts), 3, 85).collect()}
    sets = []
    for text in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(text)]
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_large_group_of_distant_copies_equals_brute_force(spark):
    """Copies on both sides of the threshold, most of them too far from any common hub."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(80)]
    texts = []
    for i in range(150):
        copy = list(base)
        for k in rng.sample(range(80), rng.randint(1, 6)):
            copy[k] = f"v{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
        if i % 10 == 0:
            texts.append(" ".join([*copy[:-1], "end"]))
    sets = [{tuple(t.split()[i : i + 3]) for i in range(78)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(documents(spark, texts), 3, 85).collect()}
    assert [found[i] for i in range(len(texts))] == group


def kept_lines(texts, ids):
    """What is left of every text when lines that five of them share stay only in the last."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    held = defaultdict(set)
    for i in ids:
        for line in (texts[i] or "").split("\n"):
            held[key(line)].add(i)
    drop = lambda i, k: len(k) >= 40 and len(held[k]) >= 5 and max(held[k]) != i
    return {i: "\n".join(x for x in (texts[i] or "").split("\n") if not drop(i, key(x))) for i in ids}


def test_only_texts_in_pairs_are_kept_for_comparison(spark):
    docs = documents(spark, [f"text {i}" for i in range(2000)])
    ids = [r.doc_id for r in docs.select("doc_id").orderBy("doc_id").collect()]
    pairs = spark.createDataFrame([(ids[i], ids[i + 1]) for i in range(0, 200, 10)], "u long, v long")
    kept = [r.doc_id for r in near_copies._needed(docs, pairs).collect()]
    assert {i for pair in pairs.collect() for i in pair} <= set(kept)
    assert len(kept) == len(set(kept)) < 400


def test_long_texts_reach_python_in_small_batches(spark):
    ship_package(spark)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

    rows = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    found = [r["bytes"] for r in rows.mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) >= 40_000_000 and max(found) < 8_000_000


def test_line_index_inserts_and_deletes(spark):
    texts = made_up_texts()
    docs = documents(spark, texts)
    index = line_dedup.LineIndex(spark)
    index.insert(docs.where("doc_id < 30"))
    index.insert(docs.where("doc_id >= 30"))
    clean = lambda rows: {r.doc_id: r.text or "" for r in index.clean(rows).collect()}
    assert clean(docs) == kept_lines(texts, range(len(texts)))
    assert index.clean(docs).columns == [*docs.columns, "n_lines", "n_dropped"]
    index.delete(docs.where("doc_id >= 24"))
    assert clean(docs.where("doc_id < 24")) == kept_lines(texts, range(24))
    index.insert(docs.where("doc_id >= 24"))
    assert clean(docs) == kept_lines(texts, range(len(texts)))


def test_repeated_documents_count_once_for_a_line(spark):
    shared = "This made-up line of more than forty characters is in few texts."
    docs = documents(spark, [f"{shared}\n{i}" for i in range(4)])
    clean = lambda index: {r.text for r in index.clean(docs).collect()}
    whole = {f"{shared}\n{i}" for i in range(4)}
    repeated, again = line_dedup.LineIndex(spark), line_dedup.LineIndex(spark)
    repeated.insert(docs.union(docs.where("doc_id = 0")).union(docs.where("doc_id = 0")))
    assert clean(repeated) == whole
    again.insert(docs)
    again.insert(docs)
    assert clean(again) == whole
    again.insert(documents(spark, [None] * 4 + [shared]))
    assert clean(again) == {"0", "1", "2", "3"}
    again.delete(docs.where("doc_id = 0"))
    assert clean(again) == whole


def test_cleaning_needs_one_python_worker_per_task(spark):
    docs = documents(spark, ["short", "a made-up line of more than forty characters"])
    index = line_dedup.LineIndex(spark)
    index.insert(docs)
    plan = index.clean(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 2  # one function finds the lines to drop, after a join another drops them


def test_cuckoo_filter_forgets_what_is_deleted():
    items = np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64)
    held = line_dedup.build_filter(items)
    assert held.contains(items).all()
    held.delete(items[:2500])
    assert held.contains(items[2500:]).all() and held.contains(items[:2500]).mean() < 0.01


def test_packing_places_every_token_once(spark):
    texts = made_up_texts() + ["It's a DOG's life, don't! x² a_b İI <|endoftext|> 한국어 á̧, 12.5%"]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    for weights in (None, {"s0": 0.7, "s1": 0.3}):
        pieces = packing.pack(documents(spark, texts), file, weights, window=256).toPandas()
        by_doc = pieces.sort_values(["doc_id", "start"]).groupby("doc_id")
        for i, rows in by_doc:
            assert np.frombuffer(b"".join(rows.ids), dtype=np.uint32).tolist() == wanted[i]
            assert rows.start.tolist() == [0, *np.cumsum(rows.length)[:-1]]
        assert len(by_doc) == len(texts)
        placed = pieces.sort_values(["sequence_id", "offset"])
        lengths = placed.groupby("sequence_id").length
        assert (placed.offset == lengths.cumsum() - placed.length).all()
        assert all(n & (n - 1) == 0 for n in lengths.sum())


@pytest.mark.parametrize("sources, tiny", [(5000, 1.0), (2, 5e-7), (3, 0.0)])
def test_small_shares_cost_no_more_than_others(sources, tiny):
    """Each token has its own place, and a source's pieces are bounded by its tokens, not by the rounds."""
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 300, sources)
    lengths[0] = 5000
    weights = np.append(np.ones(sources - 1), tiny)
    queues = packing.RoundRobin(lengths, weights, 2048)
    row, rounds, a, b = queues.pieces(np.arange(sources), np.zeros(sources, dtype=np.int64), lengths)
    assert len(row) <= lengths.sum() // packing.SHORTEST_RUN + 2 * sources + 10
    place = queues.place(row, a, rounds)
    taken = np.sort(np.repeat(place - np.cumsum(b - a) + (b - a), b - a) + np.arange((b - a).sum()))
    assert (taken == np.arange(lengths.sum())).all()


def test_mix_keeps_every_source_within_a_block(spark):
    rows = documents(spark, ["x" * 99] * 3000, source=lambda i: None if i % 10 == 0 else "a" if i % 10 < 7 else "b")
    mixed = mixing.mix_sources(rows, {"a": 0.6, "b": 0.3, "": 0.1}, block_characters=1000).toPandas()
    assert sorted(mixed.doc_id) == list(range(3000))
    assert ((mixed.mix_release <= mixed.mix_slot) & (mixed.mix_slot < mixed.mix_deadline)).all()
    slots = mixed.groupby("mix_slot").mix_source.agg(["first", "nunique"])
    assert (slots["nunique"] == 1).all()
    for source, weight in (("a", 0.6), ("b", 0.3), ("", 0.1)):
        taken = (slots["first"] == source).cumsum().to_numpy()[:250]
        assert np.abs(taken - weight * np.arange(1, 251)).max() < 1


def test_long_mix_keeps_odd_weights(spark):
    weights = {"s0": 0.61803, "s1": 0.31416, "s2": 0.06781}
    rows = documents(spark, ["x" * 9] * 12_000)
    mixed = mixing.mix_sources(rows, weights, block_characters=10).toPandas().sort_values("mix_slot")
    assert mixed.mix_slot.is_unique and len(mixed) == 12_000
    for source, weight in weights.items():
        taken = (mixed.mix_source == source).cumsum().to_numpy()[:6000]
        assert np.abs(taken - weight * np.arange(1, 6001)).max() < 1


def test_thousands_of_small_sources_leave_a_large_one_its_weight(spark):
    rows = documents(spark, ["x" * 9] * 10_000, source=lambda i: f"small{i}" if i % 2 else "large")
    mixed = mixing.mix_sources(rows, flatten=1.0, block_characters=10).toPandas().sort_values("mix_slot")
    assert mixed.mix_slot.tolist() == list(range(10_000))
    assert ((mixed.mix_release <= mixed.mix_slot) & (mixed.mix_slot < mixed.mix_deadline)).all()
    taken = (mixed.mix_source == "large").cumsum().to_numpy()
    assert np.abs(taken - 0.5 * np.arange(1, 10_001)).max() < 1


def test_archives_round_trip_and_lookup(spark):
    pages = spark.createDataFrame(
        [(5, "http://A.org/x?1", "<p>é</p>"), (3, "http://b.org/y", "<p>é</p>"), (7, None, None), (8, "http://a.org/x", "")]
        + [(None, "http://d.org/", "<p>é</p>")]
        + [(i, f"https://www.c.org/{i}", f"page {i} " * i) for i in range(10, 60)],
        "page_id long, url string, html string",
    )
    path = scratch_path(spark, "archive")
    warc.write_archives(pages, path)
    index = warc.CaptureIndex(spark, f"{path}-index")
    index.build(warc.read_archives(spark, path))
    found = {r.page_id: r for r in index.captures().collect()}
    for row in pages.collect():
        payload = (row.html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (found[row.page_id].payload_bytes, found[row.page_id].payload_digest) == (len(payload), digest)
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {5: 3, 8: 7}
    assert [(r["page_id"], r["payload"]) for r in index.lookup("https://www.c.org/17?q")] == [(17, b"page 17 " * 17)]
    assert sorted(r["page_id"] for r in index.lookup("http://a.org/x")) == [5, 8]
    assert index.lookup("http://nowhere.org/") == []


def test_large_member_needs_no_special_reader():
    big = os.urandom(1 << 10) * (1 << 14) + b"x"
    joined = warc.member(big) + b"\0" + warc.member(b"next") + b"\0"
    assert [content for _, _, content in warc.members(joined)] == [big, b"next"]


def test_quality_counts_equal_brute_force(spark):
    texts = [*made_up_texts(), "a b c\na b c\nx # $ a b c", "Menu | Home | About | Shop\n" * 20, "Good line, this is. " * 3]
    found = {r.doc_id: r for r in quality.judge_lines(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(runs)
        covered = {k + d for k, run in enumerate(runs) if often[run] > 1 for d in range(3)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)
        )
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_urls_follow_the_longest_rule_then_templates(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "a.org", "/x/")]
    urls = ["http://A.org/x/1", "http://b.a.org/x/2?q", "http://a.org/y", "http://a.org", "no scheme", None, "ftp://ba.org/x/3"]
    urls += [f"http://a.org/x/{i}" for i in range(40)] + ["http://z.net/x/77", "http://z.net/other"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [(found[i].rule, found[i].verdict) for i in (0, 1, 2, 6)] == [
        ("a.org/x/", "block"), ("a.org/x/", "block"), ("org/", "allow"), ("org/", "allow")
    ]
    assert [(found[i].host, found[i].path, found[i].rule) for i in (3, 4, 5)] == [("a.org", "", None), ("", "", None), ("", "", None)]
    assert found[47].verdict == "block" and found[47].rule is None


def test_digests_of_edits(spark):
    texts = made_up_texts()
    found = {r.doc_id: r for r in digests.compare_with_edits(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, after, half = text or "", texts[i - 1] or "", len(text or "") // 2
        assert (found[i].n_chars, found[i].edited) == (len(text), text[: len(text) - half] + after[:half])
    same = documents(spark, texts).select("text", digests.fingerprint(F.col("text")).alias("f")).collect()
    assert same[1].f == same[60].f == found[1].fingerprint and same[1].f != same[2].f


def test_language_on_held_out_texts(spark):
    rng = random.Random(1)
    syllables = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "en", "ge", "lich"], "xc": ["ção", "el", "os", "ña"]}
    names = sorted(syllables)
    make = lambda i: " ".join("".join(rng.choices(syllables[names[i % 3]], k=3)) for _ in range(20))
    docs = documents(spark, [make(i) for i in range(90)] + [None, "", "12 !"], lang=lambda i: names[i % 3] if i < 60 else None)
    found = {r.doc_id: r for r in language.predict(docs, language.train(docs, F.lit(True))).collect()}
    assert [found[i].lang_pred for i in range(60, 93)] == [names[i % 3] for i in range(60, 90)] + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = {r.doc_id: r.lang for r in language.with_known_language(docs).collect()}
    assert kept == {i: names[i % 3] for i in range(90)}
    unlabelled = language.with_known_language(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r.doc_id: r.lang for r in unlabelled} == dict.fromkeys(range(90))


def test_classifiers_learn_from_the_end_of_long_texts(spark):
    """Only words beyond the 20,000th character differ between these made-up languages."""
    rng = random.Random(6)
    words = {"xa": ["kato", "miru"], "xb": ["schen", "gelich"]}
    filler = "aeiou " * 3500
    long_text = lambda i: filler + " ".join(rng.choices(words["xa" if i % 2 else "xb"], k=40))
    docs = documents(spark, [long_text(i) for i in range(40)], lang=lambda i: "xa" if i % 2 else "xb")
    found = language.predict(docs, language.train(docs, F.col("doc_id") < 30)).collect()
    assert [r.lang_pred for r in sorted(found)[30:]] == ["xb", "xa"] * 5
    sample = labelled_texts(docs, docs.select("doc_id", F.col("lang").alias("label")), 100, 10 * 21_400)
    assert 8 <= len(sample) <= 10 and sample.text.str.len().min() > 21_000


def test_network_gradients():
    rng = np.random.default_rng(0)
    weights = toxicity.initial_weights()
    mask = rng.random((5, 4)) > 0.3
    mask[0] = True
    x, labels = rng.normal(size=(5, 4, toxicity.INPUTS)) * mask[:, :, None], np.array([1, 0, 1, 0.0])

    def loss(p):
        logits = toxicity.forward(p, x, mask)[0]
        return (np.log1p(np.exp(logits)) - labels * logits).sum()

    logits, trace = toxicity.forward(weights, x, mask)
    grads = toxicity.backward(weights, trace, 1 / (1 + np.exp(-logits)) - labels)
    for name, values in weights.items():
        for at in np.ndindex(values.shape):
            up, down = ({k: v.copy() for k, v in weights.items()} for _ in range(2))
            up[name][at] += 1e-5
            down[name][at] -= 1e-5
            assert grads[name][at] == pytest.approx((loss(up) - loss(down)) / 2e-5, abs=1e-6)


def test_toxicity_on_held_out_texts(spark):
    """Made-up insults stand for toxic words."""
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    make = lambda i: " ".join([*rng.choices(plain, k=60), *(["blargface"] if i % 4 == 0 else []), *rng.choices(plain, k=40)])
    docs = documents(spark, [make(i) for i in range(300)] + [None, "", "x"])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") < 200)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((found[i] >= 0.7) == (i % 4 == 0) for i in range(200, 300))
    assert all(0 <= found[i] < 0.5 for i in (300, 301, 302))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [
        near_copies.near_copy_groups(none), line_dedup.without_repeated_lines(none), mixing.in_mixed_order(none),
        packing.pack(none, file), quality.judge_lines(none), digests.compare_with_edits(none),
        language.with_known_language(none), language.predict(none, language.train(none, F.lit(True))),
        toxicity.score(none, toxicity.train(none, labels, F.lit(True))), url_filter.judge_urls(pages, []),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    path = scratch_path(spark, "archive")
    warc.write_archives(pages, path)
    assert warc.read_archives(spark, path).count() == 0


def test_templates_are_shared_at_every_level(spark):
    """Names in the middle of a path do not keep their pages apart; a segment blocked far more often does."""
    rules = [url_filter.Rule("block", "a.org", "/user/alice/photos"), url_filter.Rule("allow", "a.org", "/user/alice/notes")]
    rules += [url_filter.Rule("block", "a.org", "/ads/"), url_filter.Rule("allow", "a.org", "/docs/")]
    names = ["alice", "bob", *(f"{a}{b}x" for a in "abcdefgh" for b in "abcdefgh")]
    urls = [f"http://a.org/user/{n}/{kind}/{i}" for n in names for kind in ("photos", "notes") for i in range(20 if n == "alice" else 1)]
    urls += [f"http://a.org/{kind}/x" for kind in ("ads", "docs") for _ in range(50)] + ["http://a.org/" + "deep/" * 30]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.page_id]: r for r in url_filter.judge_urls(pages, rules).collect()}
    of = lambda path: got["http://a.org/" + path]
    assert of("user/alice/photos/0").template == of("user/bob/photos/0").template == "a.org/user/*/photos/*"
    assert (of("user/bob/photos/0").verdict, of("user/bob/notes/0").verdict) == ("block", "allow")
    assert of("ads/x").template != of("docs/x").template and len(got) == len(set(urls))
