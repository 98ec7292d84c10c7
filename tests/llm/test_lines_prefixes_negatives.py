"""Repeated lines, conversation prefixes and hard negatives on made-up rows and small tables."""

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from catchment.llm import hard_negatives as H
from catchment.llm.jobs import documents_without_repeated_lines_job
from catchment.llm.lines import REPEATED_LINES_SQL, drop_repeated_lines
from catchment.llm.prefix_trie import prefix_trie, with_end_digests

NOTICE = "All rights reserved by the made-up company."


def test_shared_lines_go_except_in_the_last_document(spark):
    docs = [(i, f"a{i}\n  {NOTICE.upper()}\t\n\nb\n{NOTICE}", "x") for i in range(5)]
    docs += [(7, None, "x"), (8, "", "x"), (None, NOTICE, "no id"), (2, NOTICE, "same id"), (9, "short\n" * 3 + "É" * 45, "x")]
    docs += [(10 + i, "\n" * 1000 + "é" * 45, "only A-Z are compared without case") for i in range(4)]
    frame = spark.createDataFrame(docs, "doc_id int, text string, gone string")
    got = [tuple(r) for r in drop_repeated_lines(frame).collect()]
    want = [(i, f"a{i}\n\nb", 5, 2) for i in range(4)] + [(4, docs[4][1], 5, 0), (7, "", 1, 0), (8, "", 1, 0), (None, NOTICE, 1, 0),
                                                        (2, "", 1, 1), (9, docs[9][1], 4, 0)]
    want += [(i, text, 1001, 0) for i, text, _ in docs[10:]]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert drop_repeated_lines(frame.limit(0)).count() == 0
    # The notice is in the five first documents only, the second one counting once.
    assert sum(r.n_dropped for r in drop_repeated_lines(frame, min_docs=6).collect()) == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_lines_match_reference_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_root}/{folder}/documents.parquet')")
    got = [tuple(r) for r in documents_without_repeated_lines_job(spark, os.path.join(data_root, folder)).collect()]
    assert sorted(got) == sorted(con.execute(REPEATED_LINES_SQL).fetchall())


def test_prefixes_of_made_up_conversations(spark):
    # conversation, turn, role, text: 1 and 2 share two turns, 3 stops after the first, 5 has no turns.
    turns = [(1, 0, "user", "hello there"), (1, 1, "bot", "hi"), (1, 2, "user", "bye"), (2, 5, "user", "hello there"), (2, 6, "bot", "hi"),
             (3, None, "user", "hello there"), (4, 1, None, None), (4, 2, "user", "x" * 100_000), (None, 1, "user", "no id")]
    frame = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string").withColumn("depth", F.lit("kept"))
    trie = prefix_trie(frame, spark.createDataFrame([(5,), (1,), (None,)], "conv_id int"))
    got = sorted(tuple(r) for r in trie.nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(-1))).collect())
    # conv_id, depth, parent, conversations, children, leaves, saved words
    assert got == [(1, 0, -1, 5, 2, 2, 5), (1, 1, 1, 3, 1, 1, 5), (1, 2, 1, 2, 1, 1, 1), (1, 3, 1, 1, 0, 1, 0),
                   (4, 1, 1, 1, 1, 1, 0), (4, 2, 4, 1, 0, 1, 0)]
    assert sorted((r.conv_id, r.depth, r.ids) for r in trie.ends.collect()) == [(1, 0, [5]), (1, 1, [3]), (1, 2, [2]), (1, 3, [1]), (4, 2, [4])]
    assert prefix_trie(frame.limit(0)).nodes.count() == 0


def test_a_crowd_of_equal_conversations_is_counted_over_all_shards(spark):
    same = spark.range(3000).select(F.col("id").alias("conv_id"), F.explode(F.array(*map(F.lit, (1, 2)))).alias("turn"),
                                    F.lit("user").alias("role"))
    trie = prefix_trie(same.withColumn("text", F.concat(F.lit("turn "), F.col("turn").cast("string"))))
    assert sorted(tuple(r)[3:] for r in trie.nodes.collect()) == [(3000, 0, 1, 2 * 2999), (3000, 1, 1, 4 * 2999), (3000, 1, 1, 4 * 2999)]
    assert trie.ends.count() > 1
    digests = {r.depth: r.ends_sha256 for r in with_end_digests(trie).collect()}
    joined = spark.createDataFrame([(",".join(map(str, range(3000))), "")], "a string, b string")
    assert (digests[2], digests[1]) == joined.select(F.sha2(F.col("a").cast("binary"), 256), F.sha2(F.col("b").cast("binary"), 256)).first()


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array([(a, b, c) for a in range(4) for b in range(4) for c in range(4)], np.uint8)
    order = sorted(range(len(cells)), key=H._curve_place(cells, 2).__getitem__)
    assert (np.abs(np.diff(cells[order].astype(int), axis=0)).sum(axis=1) == 1).all()


def test_hard_negatives_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(H, "SHARD_ROWS", 200)  # several shards
    monkeypatch.setattr(H, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (12, 10))
    rows = [(i, (centres[i % 12] + rng.normal(0, 0.05, 10)).tolist(), i % 12 // 3) for i in range(700)]
    rows += [(700 + i, rows[8][1], i % 4) for i in range(150)] + rows[:40]
    odd = [(None, rows[0][1], 1), (2000, None, 1), (2050, [], 1), (2100, rows[0][1], None), (2150, [math.nan] * 10, 1),
           (2200, [None] * 10, 1), (2250, [1.0, 2.0], 1), (2251, [1.0, 2.0], 1), (2252, [1.0, 1.0], 2), (2300, [1e30] * 10, 9)]
    frame = spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>, label int").withColumn("score", F.lit("kept"))
    got = {tuple(r) for r in H.hard_negatives(frame, F.col("vec_id") % 50 == 0).collect()}
    usable = list({i: (i, np.floor(256 * np.array(x)), label) for i, x, label in rows}.values())
    ids, x, labels = np.array([r[0] for r in usable]), np.stack([r[1] for r in usable]), np.array([r[2] for r in usable])
    want = {(2250, 2251, 1, 2252, 5 * 256 ** 2, 3 * 256 ** 2)}
    for a in np.nonzero(ids % 50 == 0)[0]:
        score = (x @ x[a]).astype(int)
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            want |= {(ids[a], ids[p], n + 1, ids[i], score[p], score[i]) for n, i in enumerate(fits[:3])}
    assert got == want
    assert H.hard_negatives(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0
