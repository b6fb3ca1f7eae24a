"""The corpus pipeline's stages on documents whose ids are null or repeated."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from orderlens.llm.staging import staged


def test_rows_with_null_and_repeated_ids_are_told_apart(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60)) for _ in range(5)]
    ids = [(None, 0), (None, 1), (None, 2), (7, 2), (7, 2), (7, 3), (7, 4), (3, 4)]
    columns = "doc_id long, text string, n_chars long, row string, _shorter string, _at string"
    docs = spark.createDataFrame([(n, texts[text], len(texts[text]), "clash", "clash", "clash") for n, text in ids], columns)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("near-duplicates", "repeated passages"):
        docs = staged(stages[name](spark, docs, ""), "pipeline-test")
        kept = sorted(((row["doc_id"] or 0, texts.index(row["text"])) for row in docs.where("_shorter = 'clash' and _at = 'clash'").collect()))
        assert kept == [(0, 0), (0, 1), (3, 4), (7, 2), (7, 3)]


def test_secrets_and_packing_keep_what_they_are_given(spark):
    # Made-up credentials.
    texts = ["password: hunter2hunter2 and more", "plain words", "", None, "plain words"]
    docs = spark.createDataFrame([(n, text, 0, "clash") for n, text in enumerate(texts)], "doc_id long, text string, n_chars long, _piece string")
    stages = dict(corpus_pipeline.STAGES)
    marked = stages["secrets"](spark, docs, "")
    assert marked.columns == docs.columns
    found = {row["doc_id"]: (row["text"], row["n_chars"]) for row in marked.collect()}
    assert len(found) == len(texts) and "hunter2" not in found[0][0] and found[0][1] == len(found[0][0]) and found[1] == ("plain words", 11)
    pieces = stages["packing"](spark, marked, "").collect()
    assert sorted(row["doc_id"] for row in pieces) == list(range(len(texts)))


def test_toxic_documents_go_and_clean_ones_stay(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(200)]
    toxic = [n % 4 == 0 for n in range(600)]
    texts = [" ".join([*rng.choices(words, k=30), *(["idiot", "vexuno"] if x else [])]) for x in toxic]
    folder = tempfile.mkdtemp(prefix="pipeline-test-")
    spark.createDataFrame([(n, int(x)) for n, x in enumerate(toxic)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([(n, x, 0.9) for n, x in enumerate(texts)] + [(1000, None, 0.9), (1001, "", 0.9)], "doc_id long, text string, _toxic double")
    kept = dict(corpus_pipeline.STAGES)["toxicity"](spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {row["doc_id"] for row in kept.collect()}
    assert {1000, 1001} <= ids and sum((n in ids) == toxic[n] for n in range(600)) < 30
