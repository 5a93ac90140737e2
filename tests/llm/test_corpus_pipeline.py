"""The corpus pipeline on a small table with odd rows. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, _gone string, count long"
ITEM = "Which river flows past the old mill of Brandow before it meets the Lesk near the northern harbour wall?"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Rows that each stage returns, by stage name."""
    rng = random.Random(8)
    prose = lambda n: " ".join("a" * rng.randint(1, 9) + str(rng.randint(0, 9999)) for _ in range(n))
    clean = [(i, prose(120), "en", "ab"[i % 2]) for i in range(200)]
    near = clean[7][1].split()
    near[60] = "changed"
    less_near = clean[8][1].split()
    less_near[40] = less_near[80] = "changed"  # 106 of 126 different shingles are shared, 84 percent
    rows = clean + [
        (300, clean[5][1], "en", "b"), (301, " ".join(near), "en", "a"), (307, " ".join(less_near), "en", "a"), clean[9],  # a copy, a near copy, a repeated row
        (302, "too short", "en", "a"), (302, prose(120), "en", "a"),  # one id, two texts: only the first is rejected
        (303, clean[6][1], "en", "a"), (303, prose(120), "en", "a"),
        (304, f"{prose(60)} {ITEM} {prose(60)}", "en", "b"), (304, prose(120), "en", "b"),
        (None, prose(120), None, None), (305, None, "en", "a"), (306, "", None, "a"),
    ]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out, documents = {"input": rows}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/{name}"
        stage(spark, documents, folder).write.parquet(path)
        kept = spark.read.parquet(path)
        if name != "token files":
            assert kept.columns == documents.columns
        documents = kept
        out[name] = [tuple(r)[:4] for r in kept.collect()]
    return out


def test_each_stage_drops_only_what_it_rejects(stages):
    rows = stages["input"]
    lost = lambda before, after: sorted([r[0] for r in stages[before] if r not in stages[after]], key=str)
    assert lost("input", "quality rules") == [302, 305, 306]
    assert lost("quality rules", "near duplicates") == [300, 301, 303, 307]
    assert len(stages["near duplicates"]) == len(rows) - 3 - 4 - 1  # the repeated row stays once
    assert lost("near duplicates", "benchmark decontamination") == [304]


def test_mix_and_token_files_hold_whole_documents(stages):
    mixed = stages["source mixing"]
    assert set(mixed) <= set(stages["benchmark decontamination"])
    assert len(stages["token files"]) == len(mixed)


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
