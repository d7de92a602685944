import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small corpus made up for the test, with one passage leaked, near copies and invented insults."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
    passage = " ".join(word() for _ in range(30))
    rows = [(i, " ".join(word() for _ in range(rng.randint(60, 120))), "en", f"s{i % 4}", 0) for i in range(400)]
    rows = [(i, t + " Grumfai scrolt" * 6 if i % 8 == 0 else t, *r) for i, t, *r in rows]
    rows += [(500, rows[1][1] + " " + passage, "en", "s1", 0), (600, rows[2][1], "en", "s1", 0), (601, rows[2][1].upper(), None, None, None), (602, None, "en", "s0", 0), (603, "", "en", "s0", 0), (None, "some text without an id", "en", "s0", 0), (3, rows[3][1], "en", "s3", 0)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = [r.doc_id for r in docs.collect()]
    toxic = {i for i in range(0, 400, 8)}
    assert not toxic & set(kept["toxicity"]) and len(kept["toxicity"]) >= 350
    near = kept["near_duplicates"]
    assert len(near) == len(set(near)) and {2, 3, 602, None} <= set(near) and not {600, 601, 603} & set(near)
    assert set(near) - set(kept["decontamination"]) == {500}
    assert set(kept["source_mix"]) <= set(kept["decontamination"]) and len(kept["source_mix"]) > len(kept["decontamination"])
    found = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id or -1 for r in found.collect()) == sorted(i or -1 for i in kept["source_mix"])


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, docs, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
