"""The corpus pipeline on a small folder of tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _folder(spark, path, rows, toxic) -> str:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], 1, int(r[0] in toxic)) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_takes_effect(spark, tmp_path):
    r = random.Random(7)
    texts = {i: prose(r, r.randint(30, 300)) for i in range(400)}
    toxic = set(range(0, 400, 8))
    for i in toxic:
        texts[i] += f". You {r.choice(['blorp', 'snark'])}, {prose(r, 3)}"  # invented insults
    copies = {i: texts[i - 300] for i in range(401, 480) if i - 300 not in toxic}
    texts |= copies
    texts |= {900: None, 901: "", 902: "Write to somebody@mail.example.com or 233.254.104.120"}
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, None if t is None else len(t)) for i, t in texts.items()]
    folder = _folder(spark, tmp_path / "tables", rows, toxic)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.keep(stage(spark, docs, folder), "stage")
        assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
        seen[name] = {x.doc_id: x for x in docs.collect()}
    clean = set(texts) - toxic
    assert set(seen["toxicity"]) == clean
    assert set(seen["near copies"]) == clean - set(copies)
    hidden = seen["personal data"][902]
    assert "somebody" not in hidden.text and "233.254" not in hidden.text and hidden.n_chars == len(hidden.text)
    assert all(seen["personal data"][i].text == texts[i] for i in seen["near copies"] if i != 902)
    assert set(seen["source mix"]) <= set(seen["personal data"])

    packed = corpus_pipeline.run(spark, folder).collect()
    assert {x.doc_id for x in packed} == set(seen["source mix"])
    fill = {}
    for x in packed:
        fill[x.sequence_id] = fill.get(x.sequence_id, 0) + x.length
    assert max(fill.values()) <= 2048


def test_empty_tables_go_through(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path / "none", [], set())).count() == 0


def test_texts_without_an_id_or_under_one_id_stay(spark):
    r = random.Random(9)
    texts = [prose(r, 60) for _ in range(6)]
    ids = [None, None, 5, 5, 5, 7]
    rows = [(i, t, "en", "s", len(t)) for i, t in zip([*ids, None, 5, 9], [*texts, texts[0], texts[2], texts[5]])]
    docs = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "")
    expected = sorted(zip(ids, texts), key=lambda x: x[1])
    assert sorted(((x.doc_id, x.text) for x in docs.collect()), key=lambda x: x[1]) == expected
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert sorted(((x.doc_id, x.text) for x in mixed.collect()), key=lambda x: x[1]) == expected
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert sorted(x.doc_id or 0 for x in packed) == sorted(i or 0 for i in ids)
