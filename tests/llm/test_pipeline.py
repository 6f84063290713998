"""The whole corpus preparation over a small documents table."""

from __future__ import annotations

import corpus_pipeline
from netpulse.llm import mixing
from netpulse.llm.graph import run_dir, stored
from netpulse.llm.pii import find_spans
from netpulse.llm.simhash import near_duplicates


def test_every_stage_takes_effect(spark, docs):
    table = docs.select("doc_id", "text", "lang", "source", "n_chars")
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stored(stage(spark, table, ""), f"{run_dir(spark, 'test')}/{number}")
        if name != "packing":
            assert result.columns == table.columns
            kept[name] = {r["doc_id"]: r for r in result.collect()}
            assert kept[name].keys() <= {r["doc_id"] for r in table.select("doc_id").collect()}
            table = result
    rules, distinct, clean, mixed = kept.values()
    assert 0 < len(distinct) < len(rules) < docs.count()
    assert distinct.keys() == clean.keys() == mixed.keys()
    assert not any(find_spans(r["text"]) for r in clean.values())
    assert near_duplicates(table).where("doc_id <> component_id").count() == 0
    assert {r["doc_id"] for r in result.select("doc_id").distinct().collect()} == mixed.keys()


def test_packed_sequences_hold_the_mixture(spark):
    # Made-up sources of texts of different lengths; the target is 2 : 1 : 1 by documents.
    words = {"long": 700, "middle": 300, "short": 40}
    rows = [(i, "word " * (words[s] + i % 23), s) for i, s in enumerate(["long", "long", "middle", "short"] * 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    mixed = stored(mixing.mix_documents(docs, {"long": 2, "middle": 1, "short": 1}), f"{run_dir(spark, 'test')}/mixed")
    found = corpus_pipeline.pack_sequences(spark, mixed, "").where("start = 0").join(docs, "doc_id")
    order = [r["source"] for r in found.orderBy("sequence_id", "offset").select("source").collect()]
    assert len(order) == len(rows)
    for at in range(0, len(order), 300):
        part = order[at : at + 300]
        assert abs(part.count("long") / len(part) - 0.5) < 0.12
        assert abs(part.count("short") / len(part) - 0.25) < 0.12


def test_run_over_a_folder(spark, docs):
    folder = run_dir(spark, "test-corpus")
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() > 0
