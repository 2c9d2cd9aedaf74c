"""The corpus pipeline on small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kpiflow.llm.tokens import tokenizer_json


def test_one_of_many_copies_is_packed_whole(spark, documents, tmp_path):
    """The texts are made up for the test."""
    copied = "\n".join(f"Line {n} of a text that has many copies" for n in range(30))
    docs = documents([copied] * 12 + [f"Text {n} has words of its own, such as {n * n} and {n**3}" for n in range(5)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    tokenizer = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))
    packed = [tokenizer.decode(np.frombuffer(r["ids"], "<u4").tolist()) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(text.count(copied) for text in packed) == 1


@pytest.fixture()
def labels_folder(spark, tmp_path):
    """A folder with labels made up for the test."""
    spark.createDataFrame([(0, 1), (1, 1), (2, None), (3, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_stages_keep_extra_columns_with_any_name(documents, spark, labels_folder, stage):
    """Columns that are named like those the operators work with pass through unchanged."""
    texts = ["some words\nand a line", "some words\nand more of them", None, "", "other words " * 30]
    extra = ("n_lines", "n_dropped", "col", "copy", "copies", "id", "rewritten", "head", "kept", "size")
    docs = documents(texts).drop("n_chars").withColumns({c: F.concat(F.lit(c), "doc_id") for c in extra})
    done = stage[1](spark, docs, labels_folder)
    assert done.columns == docs.columns
    rows = done.collect()
    assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in extra)
    assert stage[1](spark, docs.limit(0), labels_folder).count() == 0
