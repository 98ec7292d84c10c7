"""The stages from raw documents to training batches."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies


def test_near_copies_are_dropped_without_moving_the_other_texts(spark):
    rng = random.Random(5)
    text = lambda: " ".join(rng.choices([f"w{i}" for i in range(500)], k=40))
    rows = [(i, text()) for i in range(200)]
    rows += [(1000 + i, rows[i][1] + " more") for i in range(20)]  # near copies of the first rows
    rows += [rows[30], (31, text()), (None, text()), (None, rows[40][1]), (2000, None), (2001, ""), (2001, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4).withColumn("was", F.spark_partition_id()).localCheckpoint()
    found = drop_near_copies(spark, docs, "").withColumn("now", F.spark_partition_id()).collect()
    expected = rows[:200] + [rows[221], rows[222], (2000, None), (2001, "")]
    assert sorted(map(repr, [(r.doc_id, r.text) for r in found])) == sorted(map(repr, expected))
    assert sum(r.was == r.now for r in found) > 0.9 * len(found)
