"""Operators on documents, against brute force, exact round trips or held-out rows. All texts are made up."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catchment.operators.components import connected_components
from catchment.llm.encoding import encode_documents
from catchment.llm.language_model import score_documents, table_buckets
from catchment.llm.packing import best_buckets, pack_documents
from catchment.llm.quality import fit_quality, quality_score
from catchment.llm.similarity import _pack_set, _unpack_set, similar_documents
from catchment.llm.toxicity import fit_embeddings, fit_toxicity, gram_shares, toxicity_score
from catchment.llm.words import shingle_sets

SCHEMA = "doc_id bigint, text string, words string, lang string"  # two columns no operator asks for
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    w = split(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def made_documents(n=60, seed=3):
    """Random sentences, copies with a few changed words, a shared passage, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts = []
    for i in range(n):
        if texts and i % 3 == 0:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(6, 80))) + (" " + passage if i % 5 == 0 else ""))
    texts += [None, "", " \n\t", "one", "One", "a b c d", "A B\nC  D", "a b c d e", "é ü x", " ".join(vocabulary * 40)]
    rows = list(enumerate(texts)) + [(None, texts[1]), (5, texts[5]), (5, "same id, other text"), (None, None)]
    return [(i, t, "x", None) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_documents(), SCHEMA).repartition(3).cache()


def test_shingles_equal_a_plain_reading():
    texts = [r[1] for r in made_documents()]
    for column in (pa.array(texts, pa.string()), pa.array(["x", *texts], pa.large_string())[1:]):
        assert [len(s) for s in shingle_sets(column)] == [len(shingles(t)) for t in texts]
    same = list(shingle_sets(pa.array(["A b c d E f", "a B\tc d  e F", "a b", "b a"])))
    assert (same[0] == same[1]).all() and same[2] != same[3]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 110)] + [(7, 7), (None, 3), (50, 50)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {(r.node, r.component) for r in found.collect()} == (
        {(i, 1) for i in range(1, 21)} | {(i, 100) for i in range(100, 110)})


def test_groups_equal_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
                for g in group}
    want = Counter((rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows)))
    assert Counter(tuple(r) for r in similar_documents(docs).collect()) == want


def test_a_text_links_to_its_first_three_quarters(spark):
    """Two excerpts make the shorter text's shingles more frequent than those that only the longer one has."""
    texts = []
    for family in range(8):
        w = [f"f{family}w{i}" for i in range(104)]
        texts += [w, w[:79], w[:42], w[38:79]]
    rows = [(i, " ".join(w)) for i, w in enumerate(texts)]
    got = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {i: i - 1 if i % 4 == 1 else i for i in range(len(texts))}


def test_encoding_is_exact_and_round_trips(docs):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(TOKENIZER)
    extra = docs.sparkSession.createDataFrame([(900, "It's <|endoftext|> 12ab!! Ünḯ code", "", "")], SCHEMA)
    for chunk_words in (1, 3):
        for r in encode_documents(docs.union(extra), TOKENIZER, chunk_words=chunk_words).join(
                docs.union(extra).select("doc_id", "text"), "doc_id").where("doc_id != 5").collect():
            ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
            assert np.frombuffer(r.ids, "<u4").tolist() == ids
            assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("chunk_words", [1, 3])
def test_encoding_keeps_white_space_exactly(spark, chunk_words):
    """A tokenizer that keeps white space gives other ids when a text is cut at the wrong side of it."""
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.path.dirname(TOKENIZER), "byte_bpe_50k.json")
    tokenizer, rng = tokenizers.Tokenizer.from_file(file), random.Random(5)
    parts = ["cat", "sat", "Sat", "é", "日本", "it's", "12", "!?", " ", "  ", "\n", "\t \n", "\u00a0", "\u2003", "<|endoftext|>", "'s"]
    texts = ["cat\nsat cat sat", "The cat sat.\n\nIt  slept on a mat, and so did I. ", " ", "x" * 70_000]
    texts += ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    rows = encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), file, chunk_words=chunk_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
        assert row.decoded == text


def test_stored_shingle_sets_keep_forty_bits():
    rng = np.random.default_rng(2)
    for n in [*range(70), 5000]:
        hashes = np.sort(rng.integers(0, 2**64, n, dtype=np.uint64))
        hashes[n // 2:] |= np.uint64(255 << 56)
        packed = _pack_set(np.sort(hashes))
        assert _unpack_set(packed).tolist() == (np.sort(hashes) >> np.uint64(24)).tolist()
        assert len(packed) <= 4.125 * n + 33


def test_base_scores_equal_a_plain_count_and_context_helps(docs):
    rows = [(r.doc_id, split(r.text) + ["\n"]) for r in docs.collect()]
    counts = Counter(w for i, ws in rows if i is not None and i % 4 for w in ws)
    n, v = sum(counts.values()), len(counts)
    want = sorted((i is None, i or 0, len(ws), sum(w in counts for w in ws),
                   sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)) for i, ws in rows)
    got = score_documents(docs, F.col("doc_id") % 4 != 0).collect()
    assert {r.train_tokens for r in got} == {n}
    for w, g in zip(want, sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, r.base_score) for r in got)):
        assert w[:4] == g[:4] and w[4] == pytest.approx(g[4])
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_context_is_learned_at_every_place_of_a_text(spark):
    """The fifth word settles the sixth, so texts that keep to this are more likely than those that do not."""
    text = "we all said that {} {} today".format
    seen = [text("left", "up"), text("right", "down")] * 200
    new = [text("left", "up"), text("right", "down"), text("left", "down"), text("right", "up")]
    docs = spark.createDataFrame(list(enumerate(seen + new)), "doc_id int, text string")
    scores = {r.doc_id - len(seen): r.score for r in score_documents(docs, F.col("doc_id") < len(seen)).collect()}
    assert scores[0] + scores[1] > scores[2] + scores[3] + 0.1


def test_scores_do_not_depend_on_how_the_input_is_cut(spark, tmp_path):
    """More tasks read the texts when the scores are collected than when the model was trained."""
    rows = [(i, " ".join(f"w{j % (i + 2)}" for j in range(i))) for i in range(200)]
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4).write.parquet(path)
    docs = score_documents(spark.read.parquet(path), F.col("doc_id") % 2 == 0)
    before = {r.doc_id: r[1:] for r in docs.collect()}
    key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(key, "512")
    try:
        assert {r.doc_id: r[1:] for r in docs.select("*").collect()} == before
    finally:
        spark.conf.unset(key)
    for i, text in rows:
        words = text.split()
        assert before[i][:2] == (len(words) + 1, 1 + sum(w in {f"w{j}" for j in range(198)} for w in words))


def test_the_context_table_grows_with_the_vocabulary():
    assert all(types / table_buckets(types) <= 64 for types in (0, 400, 404_216, 5_000_000, 10**8))


def test_bucket_boundaries_are_optimal():
    rng = np.random.default_rng(1)
    lengths = np.sort(rng.choice(np.arange(1, 200), 9, replace=False))
    counts = rng.integers(1, 20, 9)

    def waste(edges):
        return sum(c * (min(e for e in edges if e >= n) - n) for n, c in zip(lengths, counts))

    from itertools import combinations
    best = min(waste([*inner, lengths[-1]]) for inner in combinations(lengths[:-1], 2))
    found = best_buckets(lengths, counts, 3)
    assert waste(found.edges) == best
    assert found.before == [int(counts[lengths <= e].sum()) for e in [0, *found.edges[:-1]]]


def test_padding_of_random_lengths_is_minimal(spark):
    from itertools import combinations
    rng = random.Random(8)
    for n_buckets in [1, 2, 3, 4] * 40:
        counts = dict(sorted(Counter(int(rng.lognormvariate(3, 1)) + 1 for _ in range(rng.randint(1, 25))).items()))
        lengths = list(counts)
        padded = lambda edges: sum(n * min(e for e in edges if e >= x) for x, n in counts.items())
        fewest = min(padded([*inner, lengths[-1]]) for k in range(n_buckets) for inner in combinations(lengths[:-1], k))
        assert padded(best_buckets(np.array(lengths), np.array(list(counts.values())), n_buckets).edges) == fewest
    texts = [" ".join("a" * n) for n in (129, 130, 130, 131, 199, 200, 200)]  # one end mark more each
    packed = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), n_buckets=2)
    assert {r.padded_tokens for r in packed.collect()} == {132, 201}


def test_batches_hold_every_document_within_the_budget(docs):
    packed = pack_documents(docs, n_buckets=4, batch_tokens=300)
    rows = packed.collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    batches = {}
    for r in rows:
        assert r.n_tokens <= r.padded_tokens
        batches.setdefault((r.bucket, r.batch), []).append(r)
    for batch in batches.values():
        assert sorted(r.place for r in batch) == list(range(len(batch)))
        assert len(batch) == 1 or sum(r.padded_tokens for r in batch) <= 300


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "house", "river", "walks", "green", "and", "slowly", "morning", "table", "a", "bread"]
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(vocabulary, k=rng.randint(15, 60))
        toxic, good = i % 4 == 0, i % 3 != 0
        if toxic:  # made-up insults; those of the test rows are spelt in ways that training never saw
            words.insert(3, rng.choice(["grumbleface", "grumblehead"] if i < 450 else ["grumblfaces", "grumbleheadd"]))
            words.insert(9, "grumblepot")
        text = " ".join(words).capitalize() + "." if good else "## ".join(words).upper() + "##"
        rows.append((i, text))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame(rows + [(None, "x"), (1000, None)], "doc_id bigint, text string")
    known = spark.createDataFrame(labels[:450] + [(None, 1, 1), (3, None, None)], "doc_id bigint, quality int, toxic int")
    found = {r.doc_id: r for r in docs.select("doc_id", quality_score(fit_quality(docs, known)).alias("q"),
                                              toxicity_score(fit_toxicity(docs, known)).alias("t")).collect()}
    test = labels[450:]
    assert np.mean([(found[i].q >= 0.3) == bool(q) for i, q, _ in test]) > 0.97
    assert np.mean([(found[i].t >= 0.3) == bool(t) for i, _, t in test]) > 0.9
    assert all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in found.values())


def test_toxicity_training_settles():
    """Texts that tell nothing score the labels' share, whichever labels come last."""
    texts = pa.array(["the same few words"] * 1000)
    grams, shares = zip(*gram_shares(texts))
    for seed in (2, 3):
        y = (np.random.default_rng(seed).permutation(1000) < 200).astype(float)
        model = fit_embeddings(pa.array(grams, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32())), y, np.ones(1000))
        assert abs(model.probability(texts[:1])[0] - 0.2) < 0.006


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert similar_documents(docs).count() == pack_documents(docs).count() == 0
    assert score_documents(docs, F.lit(True)).count() == encode_documents(docs, TOKENIZER).count() == 0
    one = spark.createDataFrame([(1, None)], "doc_id bigint, text string")
    assert one.select(quality_score(fit_quality(docs, labels)), toxicity_score(fit_toxicity(docs, labels))).first() == (0.5, 0.5)
