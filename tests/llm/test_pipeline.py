"""All stages of the corpus pipeline on small rows.  The texts are made up; an invented word stands for abuse."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
LABELS = "doc_id long, toxic int, lang string"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


def _folder(spark, path, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    texts = {i: _words(rng, 60) for i in range(200)}
    toxic = [i for i in texts if i % 4 == 0]
    for i in toxic:
        texts[i] += " zorkhead zorkhead"
    texts |= {201: texts[1], 202: texts[1], 203: texts[3] + ' password = "hunter2hunter2"', 204: None,
              205: "", 206: _words(rng, 3000)}
    rows = [(i, text, "en", None if i % 5 == 0 else "web", len(text or "")) for i, text in texts.items()]
    folder = _folder(spark, tmp_path, [*rows, rows[-1]],
                     [(i, int(i in toxic), "en") for i in range(200)] + [(None, 1, None), (7, None, None)])
    docs, kept = corpus_pipeline.documents(spark, folder), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "pipeline-test")
        assert docs.columns == [column.split()[0] for column in DOCUMENTS.split(", ")]
        kept[name] = docs.collect()
    assert {r.doc_id for r in kept["toxicity"]} == set(texts) - set(toxic)
    unique = [r.doc_id for r in kept["near duplicates"]]
    assert len(unique) == len(set(unique)) and len({1, 201, 202} & set(unique)) == 1
    assert len({204, 205} & set(unique)) == 1 and set(range(5, 200)) - set(toxic) <= set(unique)
    assert len(kept["secrets"]) == len(unique)
    assert not any("hunter2" in (r.text or "") for r in kept["secrets"])
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in kept["mixing"]}


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [], [])).count() == 0
