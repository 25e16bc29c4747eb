"""The whole way from documents to packed windows, on a small made-up corpus whose course is known."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from codeframe.llm import packing

WORDS = [f"{a}{b}" for a in ("ra", "lo", "mi", "te", "su", "no") for b in ("den", "sil", "mor", "kat", "pel", "wun")]


def prose(seed: int, sentences: int = 12) -> str:
    """Made-up sentences, no two texts alike."""
    rng = np.random.default_rng(seed)
    return "\n".join(" ".join(rng.choice(WORDS, 9)).capitalize() + "." for _ in range(sentences))


def corpus(spark, folder):
    texts = {i: prose(i) for i in range(40)}
    texts[100] = texts[3]  # an exact copy
    texts[101] = "Too short."
    texts[102] = None
    texts[103] = texts[5].replace("\n", "\nHome | About | Contact | Login\n", 1)  # a copy, once its menu is gone
    texts[104] = prose(104) + "\nWrite to jo.doe@example.org for more of these words."  # a made-up address
    rows = [(i, t, "en", "big" if i % 4 else "small", None if t is None else len(t), i) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, judged_text long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    return texts


def test_stages_keep_what_they_should(spark, tmp_path):
    texts = corpus(spark, str(tmp_path))
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema == docs.schema, name
        path = f"{tmp_path}/{name.replace(' ', '-')}"
        kept.write.parquet(path)
        docs = spark.read.parquet(path)
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(seen["quality rules"]) == set(texts) - {101, 102} and seen["quality rules"][103] == texts[5]
    assert set(seen["near-duplicates"]) == {*range(40), 104}
    redacted = seen["personal data"]
    assert redacted[104] == texts[104].replace("jo.doe@example.org", "[email]") and all(redacted[i] == texts[i] for i in range(40))
    assert set(seen["mixing"]) == set(redacted)


def test_run_packs_every_document_that_stays(spark, tmp_path):
    corpus(spark, str(tmp_path))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == {*range(40), 104}
    windows = {}
    for r in pieces:
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for window in windows.values():
        at = 0
        for offset, length in sorted(window):
            assert offset == at
            at += length
        assert at <= packing.WINDOW


def test_run_on_an_empty_table(spark, tmp_path):
    corpus(spark, str(tmp_path / "full"))
    spark.read.parquet(f"{tmp_path}/full/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
