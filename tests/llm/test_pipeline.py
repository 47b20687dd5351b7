"""The whole chain over small made-up tables."""

import random

import pytest

import corpus_pipeline

WORDS = "the a river tree garden house morning evening light water stone road field village market bread paper letter winter summer walks stands finds brings keeps turns under over near with from quiet bright small old green".split()
SCHEMA = "doc_id long, text string, lang string, score string, n_words string, spans int"


def _text(rng, n=150):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good documents, near copies of some, toxic ones (an invented word marks them), and odd rows."""
    rng = random.Random(4)
    good = {i: _text(rng) for i in range(120)}
    rows = [(i, t) for i, t in good.items()]
    for i in range(40):
        words = good[i].split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((200 + i, " ".join(words)))
    toxic = [(300 + i, f"{_text(rng, 60)} grobnak {_text(rng, 60)} you grobnak") for i in range(60)]
    odd = [(400, None), (401, ""), (402, "word " * 4000), (None, good[0])]
    root = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame([(i, t, None if i == 5 else "en", "own", "own too", 7) for i, t in [*rows, *toxic, *odd]], SCHEMA)
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, 0) for i in range(120)] + [(i, 0, 1) for i, _ in toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_every_stage_keeps_the_columns_and_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        assert {(r.score, r.n_words, r.spans) for r in docs.collect()} == {("own", "own too", 7)}
        ids.append({r.doc_id for r in docs.collect()})
    untoxic, good, distinct, clean = ids
    assert not untoxic & set(range(300, 360)) and set(range(120)) <= untoxic
    assert len(good & set(range(120))) >= 114 and not good & {400, 401, 402}
    copies = {i for i in range(40) if i in good and 200 + i in good}
    assert len(copies) >= 36 and all((i in distinct) + (200 + i in distinct) <= 1 for i in copies)
    assert clean == distinct
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in packed} == clean


def test_an_empty_table(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
