"""Toxicity scores on labels the model has not seen, and odd rows."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm.toxicity import _scorer, drop_toxic, run_toxicity_scores


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    scored = run_toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    right = scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()
    assert dict(map(tuple, right))[0] > 0.98
    assert dict(map(tuple, right))[1] > 0.75


def test_odd_rows(spark):
    # Insults and labels are made up for the test.
    rows = [(i, ("you grobnik. " if i % 2 else "a fine day. ") + "Words follow.", "x") for i in range(60)]
    docs = spark.createDataFrame(rows + [(90, None, "x"), (91, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(90, None)], "doc_id long, toxic int")
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(0, 60, 2), 90, 91}
    assert drop_toxic(docs.limit(0), labels).count() == 0


def test_memory_of_a_task_stays_small():
    texts = pa.array(["some words of a sentence. " * 40] * 4000)
    batch = pa.RecordBatch.from_arrays([pa.array(range(4000)), texts], ["row", "text"])
    score = _scorer(np.arange(1 << 20), np.full(1 << 20, 0.01, np.float32), -3.0)
    tracemalloc.start()
    rows = sum(part.num_rows for part in score(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 4000
    assert peak < 64 << 20
