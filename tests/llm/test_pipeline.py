"""The whole pipeline on an invented corpus with extra columns whose names the stages use inside."""

import random

import corpus_pipeline

WORDS = [a + b for a in "ka lo mi nu re sa ti vo we xy".split() for b in "ban dor fel gim hul jop".split()]


def prose(seed, n=120):
    pick = random.Random(seed)
    return ". ".join(" ".join(pick.choice(WORDS) for _ in range(12)) for _ in range(n // 12)) + "."


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    passage = prose(900, 36)
    texts = {i: prose(i) for i in range(30)}
    texts |= {
        30: texts[3].replace("ban", "Ban", 1) + " more", 31: f"{prose(31)} {passage}", 32: "too short", 33: None, 34: "",
        35: f"{prose(35)}\n{prose(5)}", 36: " ".join(["same words"] * 90),
    }
    rows = [(i, t, "en", "s", 0, 1, 2, 3, "a", "b") for i, t in texts.items()]
    names = "doc_id long, text string, lang string, source string, _id int, _key int, _bad int, _doc int, _gone string, band string"
    spark.createDataFrame([*rows, rows[8]], names).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 30), 0) for i in range(37)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert found.columns == docs.columns
        found.write.parquet(f"{tmp_path}/stage{i}")
        docs = spark.read.parquet(f"{tmp_path}/stage{i}")
        seen[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    assert not {32, 33, 34, 36} & set(seen["quality_rules"]) and set(range(30)) <= set(seen["quality_rules"])
    assert 8 in seen["line_dedup"] and 30 not in seen["near_duplicates"]
    assert seen["near_duplicates"].count(8) == 1 and 35 in seen["near_duplicates"]
    assert 31 in seen["near_duplicates"] and 31 not in seen["decontamination"]
    assert set(seen["packing"]) == set(seen["decontamination"]) >= set(range(30))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == set(seen["packing"])
