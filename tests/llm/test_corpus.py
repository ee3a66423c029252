"""Corpus operators against brute-force versions on small made-up rows, with
nulls, empty texts, repeats and extra columns among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import uuid
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tapline.llm import byte_bpe, circulant_minhash, exact_dedup, gated_network, language_id, language_model, line_dedup, mixing, personal_data, quality, set_join, similar_sets, vector_search
from tapline.llm.common import store, store_result, word_count, words_of
from tapline.llm.components import components
from tapline.sources.store import shared_folder, write_table

DOCS = "doc_id long, text string, source string, lang string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents in two languages with odd rows."""
    rng = random.Random(5)
    words = {"en": "the of and ring thing with more under water stone".split(), "de": "der die und über nicht schön wasser stein mehr unter".split()}
    rows = []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        text = "\n".join(" ".join(rng.choices(words[lang], k=rng.randint(3, 12))) for _ in range(rng.randint(1, 6)))
        rows.append((i, text, f"s{i % 3}", lang, "x"))
    rows += [(200, None, None, None, None), (201, "", "s0", "en", "x"), (None, "no id here", None, None, "x"), (202, " \n\t ", "s1", None, "x")]
    rows += [(7, rows[7][1].upper(), "s1", "de", "x"), rows[8], rows[8], (203, "123 456 !!", "s2", None, "x")]
    return spark.createDataFrame(rows, DOCS).repartition(3).persist()


def test_exact_duplicates_keep_one_row_per_text(docs):
    rows = docs.collect()
    plain = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = {}
    for r in rows:
        groups.setdefault(plain(r.text), []).append(r.doc_id)
    found = exact_dedup.exact_duplicates(docs).collect()
    expected = Counter(
        (i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    )
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({hashlib.sha256(t.encode()).hexdigest(): 1 for t in groups})


def test_digest_runs_merge_in_order(spark):
    """Copies in all runs meet in one row, by sorted merges alone."""
    digests = spark.range(640).selectExpr("id AS doc_id", "CAST(id % 5 AS STRING) AS text_sha256", "1 AS n_bytes", "CAST(id % 64 AS INT) AS run")
    merged = exact_dedup.merge_runs(digests)
    assert sorted(map(tuple, merged.collect())) == [(str(i), 1, 635 + i, 128) for i in range(5)]
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortAggregate") >= 6 and "HashAggregate" not in plan and "Python" not in plan


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    root = {x: x for e in edges for x in e}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {x: find(x) for x in root if find(x) != x}


@pytest.mark.parametrize("members", [similar_sets.MEMBERS, 3000])
@pytest.mark.parametrize(("join", "n", "percent"), [(set_join, 3, 90), (set_join, 5, 80), (circulant_minhash, 3, 85)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, join, n, percent, members):
    """Edited copies on both sides of the threshold, and odd rows; also with
    clusters that are cut into blocks."""
    monkeypatch.setattr(similar_sets, "MEMBERS", members)
    monkeypatch.setattr(similar_sets, "SKETCHES", members // 300)
    rng = random.Random(n)
    rows = []
    for base in range(6):
        words = [f"w{rng.randrange(4000)}" for _ in range((12, 60, 150, 150, 400, 90)[base])]
        for copy in range(25):
            edited = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 25)):
                edited[rng.randrange(len(edited))] = f"new{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(edited)))
    rows += [(900, None), (901, ""), (902, "one two"), (903, "ONE  two"), (904, rows[0][1]), (5, rows[5][1])]

    def grams(text):
        w = (text or "").lower().split()
        return frozenset(tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()

    sets = [grams(t) for _, t in rows]
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if label[i] != label[j] and a and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = join.near_duplicates(docs, n, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter((i, len(s), x) for (i, _), s, x in zip(rows, sets, label, strict=True))
    if join is circulant_minhash:
        return
    left = set_join.drop_near_duplicates(docs, n, percent).collect()
    assert sorted(r.doc_id for r in left) == sorted({x if s else i for (i, _), s, x in zip(rows, sets, label, strict=True)})


def test_sketches_tell_large_sets_apart():
    """Also when one set is so much larger that its sketch is longer."""
    rng = np.random.default_rng(3)
    draw = lambda n: np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
    first = draw(8000)
    sets = [first, draw(8000), draw(9500), np.concatenate([first[300:], draw(900)])]
    bits = similar_sets.level(pa.array(map(set_join.sketch, sets), pa.list_(pa.int64())))
    alike = set_join.alike_by_sketch(80)(bits[0], len(first), bits, np.array(list(map(len, sets))))
    assert alike.tolist() == [True, False, False, True]


def test_repeated_passages_go_but_every_line_survives(spark):
    passage = "first shared line\nsecond shared line\nthird shared line\nfourth shared line"
    rows = [(1, f"own a\n{passage}"), (2, f"{passage}\nown b"), (3, "first shared line\nsecond shared line"), (4, None), (5, "")]
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], []), 2: ("own b", [0, 1, 2, 3]), 3: (rows[2][1], []), 4: (None, []), 5: ("", [])}


def test_repeated_passages_inside_lines_go(spark):
    """The passage fills part of one line, or is broken into several."""
    passage = "The first shared sentence. Is this the second one? The third follows J. R. R. Stone!"
    rows = [(1, f"Something of its own. {passage} And an end."), (2, f"Other words begin here. {passage}"), (3, passage.replace("? ", "?\n") + "\n\nIts own  end. \n")]
    rows += [(4, "Written by J. R. R. Stone."), (5, "Read by J. R. R. Stone."), (6, "一二三。四五六！七八九？"), (7, "十。一二三。四五六！七八九？")]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(rows) | {2: "Other words begin here.", 3: "\nIts own  end. \n", 7: "十。"}


def test_passages_repeated_within_a_document_stay_once(spark):
    """Equal lines overlap themselves; a later document with some of them has none
    to keep. A text with the character that marks ends is split alike."""
    rows = [(1, "same line\n" * 5), (2, "same line\n" * 3), (3, "One more. Two more. Three more.\x1e"), (4, "One more. Two more. Three more.\x1e And.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, removed_lines string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert found[1] == ("same line\n" * 3, [3, 4]) and found[2] == ("", [0, 1, 2])
    assert found[3] == (rows[2][1], []) and found[4] == (rows[3][1], [])
    marked = docs.select(line_dedup.split_lines(F.col("text")).alias("lines"), "text").collect()
    assert all("".join(r.lines) == r.text for r in marked) and len(marked[3].lines) == 3


def test_repeated_passages_match_a_plain_version(spark):
    """Made-up documents of few different lines, so that windows overlap often."""
    rng = random.Random(8)
    rows = [(i, "\n".join(rng.choice("abcdefgh") * 3 for _ in range(rng.randint(1, 14)))) for i in range(60)]
    windows = lambda text: [tuple(text.split("\n")[at : at + 3]) for at in range(text.count("\n") - 1)]
    first, expected, seen = {}, {}, Counter(w for _, text in rows for w in windows(text))
    for i, text in rows:
        for at, window in enumerate(windows(text)):
            first.setdefault(window, (i, at))
    for i, text in rows:
        known, again, kept = set(), set(), set()
        for at, window in enumerate(windows(text)):
            doc, place = first[window]
            if seen[window] > 1:
                (known if doc != i else kept if place == at else again).update(range(at, at + 3))
        expected[i] = sorted(known | again - kept)
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_lines for r in found} == expected and sum(map(bool, expected.values())) > 10


def test_mix_meets_targets(docs):
    sized = docs.withColumn("size", word_count(F.col("text")))
    rows = mixing.mix_sources(sized, F.xxhash64("doc_id", "text")).collect()
    assert len(rows) == docs.count() and max(r.copies for r in rows) <= 2
    size = {r.source: r.source_size for r in rows}
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size.values()))
    for source, target in targets.items():
        assert target <= 2 * size[source] + 1e-6
        largest = max(r["size"] for r in rows if r.source == source)
        assert abs(sum(r.copies * r["size"] for r in rows if r.source == source) - target) <= largest


def test_tokens_equal_the_reference_encoder():
    lines = byte_bpe.rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(lines), special_tokens={})
    own, rng = byte_bpe.transducer(lines), random.Random(2)
    texts = ["", " ", "a" * 5000, "it's  THE\n\n end. "] + ["".join(rng.choices("abcdething ION's \n\té漢😀019.,-", k=rng.randint(1, 80))) for _ in range(3000)]
    for text in texts:
        ids = array("I", own.encode(text))
        assert ids.tolist() == known.encode_ordinary(text)
        assert "".join(byte_bpe.decode_ids(own.tokens, ids, at_once=3)) == text


def test_letters_are_kept_once_whatever_follows_them():
    lines = byte_bpe.rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    own = byte_bpe.Transducer(byte_bpe.read_ranks(lines))
    ids = own.encode("a stone, stone. stone! 1,5")
    assert b"".join(own.tokens[i] for i in array("I", ids)) == b"a stone, stone. stone! 1,5" and set(own.words) == {"stone", "1,5"}


def test_only_the_result_stays_on_disk(spark, docs):
    """Tables stored on the way to a result are deleted, those stored before it are not."""
    folders = lambda table: {os.path.dirname(f.removeprefix("file://")) for f in table.inputFiles()}
    before, made = store(docs, "before"), set()

    def passing(table, name):
        table = store(table, name)
        made.update(folders(table))
        return table

    result = store_result(lambda: passing(passing(before, "first").where("doc_id > 5"), "second").where("doc_id > 100"), "result")
    assert len(made) == 2 and not any(map(os.path.exists, made)) and all(map(os.path.exists, folders(before) | folders(result)))
    assert result.count() == docs.where("doc_id > 100").count()


def test_stored_texts_take_little_room(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(300)), lambda i: F.concat(F.lit("word"), F.pmod(F.xxhash64("id", i), F.lit(1000)))), " ")
    texts = spark.range(2000).select(text.alias("text")).coalesce(1)
    room = lambda table: sum(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles())
    assert room(store(texts, "texts")) < 0.7 * room(write_table(texts, f"{shared_folder(spark)}/plain-{uuid.uuid4().hex}"))


def test_signatures_are_deleted_once_candidates_are_known(spark, docs, monkeypatch):
    gone = []
    discard = similar_sets.discard
    monkeypatch.setattr(similar_sets, "discard", lambda *tables: gone.extend(t.inputFiles()[0] for t in tables) or discard(*tables))
    assert set_join.near_duplicates(docs, n=3, percent=80).count() == docs.count()
    assert len(gone) == 2 and not any(os.path.exists(f.removeprefix("file://")) for f in gone)


def test_token_columns_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, path), path).collect()
    assert len(rows) == docs.count() and all(r.decoded_text == (r.text or "") and len(r.token_ids) == 4 * r.n_tokens for r in rows)


def test_languages_of_held_out_documents(docs):
    model = language_id.train_language_model(docs, F.coalesce(F.col("doc_id") % 3 != 1, F.lit(False)))
    rows = language_id.predict_languages(docs, model).collect()
    held = [r for r in rows if r.lang and r.text and r.doc_id is not None and r.doc_id % 3 == 1]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.9
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in rows if not re.search("[A-Za-z]", r.text or ""))
    assert model.predict("½ ² 3 _") == ("und", 0.0)
    nobody = language_id.train_language_model(docs, F.lit(False))
    assert {r.lang_pred for r in language_id.predict_languages(docs, nobody).collect()} == {"und"}


def test_personal_data_by_rule_and_by_context(spark):
    """Made-up addresses and numbers. 'badge:' introduces known numbers, so the
    unknown ones after it are found; 'the' introduces anything and stays out."""
    rows = [(i, f"the stone, badge: +49 30 1234{i:04d} and the a{i}@mail.example.org") for i in range(9)]
    rows += [(20, "badge: X-4711-22 in the 2024-report"), (21, None), (22, ""), (23, "10.0.0.300 1.2.3.4 4111 1111 1111 1111")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pick = lambda i, spans: [(personal_data.KINDS[s.order], dict(rows)[i][s.start : s.end]) for s in found[i][spans]]
    assert pick(0, "base_spans") == [("phone", "+49 30 12340000"), ("email", "a0@mail.example.org")]
    assert pick(20, "spans") == [("id", "X-4711-22")] and not found[20].base_spans
    assert pick(23, "spans") == [("ip", "1.2.3.4")] or ("ip", "1.2.3.4") in pick(23, "spans")
    assert not found[21].spans and not found[22].spans


def test_identifiers_in_unspaced_text(spark):
    """Made-up numbers: known phone numbers teach the cue, and long unspaced records
    hold an unknown one, also after a very long word."""
    rows = [(i, f'{{"pad":"{"x" * 300}","badge":+49 30 1234{i:04d}}}') for i in range(9)]
    rows += [(20, f'{{"pad":"{"x" * 300}","badge":X-4711-22,"pad":"{"y" * 300}"}}'), (21, f"{'long' * 40}: +1 555 0100 200")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    strings = list(personal_data.introduced(rows[9][1], []))
    assert [(s[2], s[3]) for s in strings] == [(":", "X-4711-22")]
    assert next(personal_data.introduced(rows[10][1], list(personal_data.find_identifiers(rows[10][1]))))[2] == "long" * 40 + ":"
    assert len(found) == 11 and all(found[i].base_spans for i in range(9))


def test_quality_prefers_what_resembles_the_target(spark):
    rng = random.Random(3)
    good, bad = "calm clear plain word order sense".split(), "BUY!! win$$ click### now!!".split()
    rows = [(i, " ".join(rng.choices(good if i % 4 else bad + good[:2], k=40))) for i in range(200)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = quality.resample_by_importance(docs, docs.where("doc_id < 60 AND doc_id % 4 > 0"), 0.75).collect()
    assert len(found) == 202 and sum(r.kept for r in found) == int(0.75 * 202)
    assert np.mean([r.kept for r in found if r.doc_id < 200 and r.doc_id % 4]) > 0.95


def test_quality_notices_a_few_words_the_target_never_has(spark):
    """Texts the model has not learned from, of rare words that differ from text to
    text; every fourth holds a few insults (made up for the test)."""
    rng = random.Random(4)
    usual = "calm clear plain word order sense".split()
    text = lambda i: [*rng.choices(usual, k=40), *(f"rare{rng.random()}" for _ in range(20)), *["oaf", "lout"] * (3 * (i % 4 == 0))]
    docs = spark.createDataFrame([(i, " ".join(text(i))) for i in range(600)], "doc_id long, text string")
    found = quality.resample_by_importance(docs, docs.where("doc_id < 300 AND doc_id % 4 > 0"), 0.75).where("doc_id >= 300").collect()
    assert np.mean([r.kept for r in found if r.doc_id % 4]) > 0.95
    assert np.mean([r.kept for r in found if r.doc_id % 4 == 0]) < 0.15


def test_language_model_counts_and_beats_unigrams(docs):
    training = F.coalesce(F.col("doc_id") % 4 != 1, F.lit(False))
    found = language_model.score_texts(docs, training, share=1.0).collect()
    rows = docs.collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for r in rows if r.doc_id is not None and r.doc_id % 4 != 1 for w in tokens(r.text))
    total, distinct = sum(counts.values()), len(counts)
    base = lambda t: sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(t))
    expected = sorted((r.doc_id or -1, len(tokens(r.text)), sum(w in counts for w in tokens(r.text)), round(base(r.text), 6)) for r in rows)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_copies_of_a_text_are_learned_from_in_many_tasks(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("the same words").alias("text"))
    dealt = language_model.deal_texts(docs, share=1.0, per_task=50)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) < 100
    assert 100 < language_model.deal_texts(docs, share=0.5, per_task=50).count() < 300


def test_network_learns_from_all_training_texts_by_default(spark, monkeypatch):
    shares = []
    train = language_model.train_network
    monkeypatch.setattr(language_model, "train_network", lambda texts, vocabulary, share: shares.append(share) or train(texts, vocabulary, share))
    language_model.score_texts(spark.createDataFrame([(1, "a b"), (2, "b c")], "doc_id long, text string"), F.lit(True)).collect()
    assert shares == [1.0]


def test_training_reads_bounded_chunks(monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK", 10)
    known = language_model.Vocabulary([b"a", b"b"], np.array([5, 3]), np.zeros((gated_network.TAIL, 2)), 8, 2)
    batch = pa.RecordBatch.from_arrays([pa.array(["a b a", None, "b"] * 20)], names=["text"])
    chunks = list(language_model.read_chunks(iter([batch, batch]), known))
    assert sum(map(len, chunks)) == 120 and max(sum(map(len, c)) for c in chunks) < 14
    start = gated_network.first_weights(known.symbol_counts)
    texts = [t for c in chunks for t in c]
    assert gated_network.score(gated_network.train_chunks(start, iter(chunks)), texts).sum() > gated_network.score(start, texts).sum()


def test_tokens_of_odd_texts_and_their_symbols():
    texts = [" a  B\x0bc\x1cd \n", "", None, "\u00c9 X\x85y\x00 z", "\t"]
    tokens, ends = language_model.tokens_of(pa.array(["left out", *texts])[1:])
    expected = [[*words_of(t), language_model.END] for t in texts]
    assert tokens.to_pylist() == sum(expected, []) and ends.tolist() == np.cumsum([len(t) for t in expected]).tolist()
    assert gated_network.tail_symbols(tokens).tolist() == [gated_network.tail_symbol(w) for w in tokens.to_pylist()]


def test_network_gradient():
    """A small step along the gradient raises the likelihood of what was read."""
    texts = [np.array([1, 2, 3, 2, 1, 1030, 0], np.int32), np.array([2, 2, 0], np.int32)] * 20
    start = gated_network.first_weights(np.ones(gated_network.SYMBOLS))
    assert gated_network.score(gated_network.train(start, texts), texts).sum() > gated_network.score(start, texts).sum()


def test_training_streams_hold_every_token_once():
    """A very long text is shared out, so no stream runs on alone."""
    texts = [np.arange(n, dtype=np.int32) % 900 for n in (5000, 3, 1, 40, 700)]
    windows = list(gated_network.even_streams(texts, 7, 16))
    assert sum(after.size for _, after in windows) == 5744 and {after.shape[1] for _, after in windows[:-1]} == {7}
    assert sum((before == gated_network.SYMBOLS).sum() for before, _ in windows) == len(texts)
    assert Counter(np.concatenate([after.ravel() for _, after in windows]).tolist()) == Counter(np.concatenate(texts).tolist())


def test_network_gradients_match_differences():
    """Each kind of weight against the change in likelihood that a small step makes."""
    rng = np.random.default_rng(3)
    weights = {k: (v + rng.normal(0, 0.3, v.shape)).astype(np.float32) for k, v in gated_network.first_weights(np.ones(gated_network.SYMBOLS)).items()}
    before, after = next(gated_network.even_streams([rng.integers(0, gated_network.SYMBOLS, 9).astype(np.int32) for _ in range(40)], 30, 12))
    learn = {k: np.zeros_like(v) for k, v in weights.items()}
    empty = np.zeros((before.shape[1], gated_network.STATE), np.float32)

    def likelihood(w, learn=None):
        states, kept = gated_network.forward(w, before, empty)
        logp, back = gated_network.output(w, states.reshape(-1, gated_network.STATE), after.ravel(), learn)
        if learn:
            gated_network.backward(w, before, kept, back.reshape(states.shape), learn)
        return logp.sum(dtype=float)

    likelihood(weights, learn)
    for k, gradient in learn.items():
        step = 0.01 * gradient / np.linalg.norm(gradient)
        change = likelihood(weights | {k: weights[k] - step}) - likelihood(weights | {k: weights[k] + step})
        assert change == pytest.approx(0.02 * np.linalg.norm(gradient), rel=0.03), k


def test_vector_search_recall_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 32))
    x[100:130] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2050, [0.0] * 32), (2100, [float("nan")] * 32), (2150, [None] * 32), (None, x[3].tolist())]
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 1500, 50)) and got[0] == [100, 101, 102, 103, 104]
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    for q, near in got.items():
        score = unit @ unit[q]
        score[q] = -9
        hits += len(set(near) & set(np.lexsort((np.arange(1500), -score.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(got)


def test_vector_search_bounds_both_sides_of_a_comparison(spark, monkeypatch):
    """Small groups find what large ones find."""
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 16)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    find = lambda: sorted(map(tuple, vector_search.nearest_neighbours(vectors, F.col("vec_id") % 2 == 0, probes=1.0).collect()))
    whole = find()
    monkeypatch.setattr(vector_search, "PART", 40)
    monkeypatch.setattr(vector_search, "QUERIES", 40)
    one_list = [vectors.withColumn("list", F.array(F.lit(0))).where("vec_id % 2 = 0"), vectors.withColumn("list", F.lit(0))]
    for side, copies in zip(vector_search.deal(*one_list), (15 * 300, 8 * 600), strict=True):
        sizes = [r["count"] for r in side.groupBy("list", "part", "block").count().collect()]
        assert len(sizes) == 15 * 8 and sum(sizes) == copies and max(sizes) < 80
    dealt = find()
    assert len(whole) == 5 * 300 and [r[:3] for r in dealt] == [r[:3] for r in whole]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    results = [
        exact_dedup.exact_duplicates(none),
        set_join.near_duplicates(none),
        circulant_minhash.near_duplicates(none),
        line_dedup.remove_repeated_passages(none),
        mixing.mix_sources(none.withColumn("size", word_count(F.col("text"))), F.xxhash64("doc_id")),
        byte_bpe.encode_texts(none, path),
        language_id.predict_languages(none, language_id.train_language_model(none, F.lit(True))),
        personal_data.find_personal_data(none),
        quality.resample_by_importance(none, none, 0.5),
        language_model.score_texts(none, F.lit(True)),
        vector_search.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
