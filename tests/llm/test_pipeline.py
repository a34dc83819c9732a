"""The whole corpus pipeline on made-up texts of each kind it treats."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from sitecover.session import scratch_path


def test_pipeline_from_documents_to_sequences(spark):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randrange(3, 9))) for _ in range(3000)]
    make = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, item = make(60), make(40)
    texts = {i: make(150) for i in range(30)}
    texts[30] = texts[3]  # an exact copy
    texts[31] = texts[4] + " end"  # a near copy
    texts[32] = f"{make(100)} {passage}"
    texts[33] = f"{passage} {make(100)}"
    texts[34] = f"{make(60)} {item} {make(60)}"  # holds a benchmark text
    texts[35] = "too short"
    texts[36] = "again and again it says so " * 40
    folder = scratch_path(spark, "corpus")
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(35)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    packed = {}
    for r in corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect():
        packed[r.doc_id] = packed.get(r.doc_id, b"") + bytes(r.ids)
    assert set(packed) == {*range(30), 32, 33}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids + [2]
    got = {i: np.frombuffer(b, "<u4").tolist() for i, b in packed.items()}
    assert all(got[i] == ids(texts[i]) for i in range(30))
    # Only one of the two copies of the passage is left.
    assert len(got[32]) + len(got[33]) < len(ids(texts[32])) + len(ids(texts[33])) - 60
