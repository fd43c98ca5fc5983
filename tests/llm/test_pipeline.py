"""All stages of the corpus pipeline and the columns of the stored-table jobs, on the smallest stored tables."""

import os

import pytest

import corpus_pipeline
from quillcast.llm import decontamination, licenses, mixing, sharding
from quillcast.llm.common import read


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_every_stage_keeps_the_columns_and_the_last_counts_tokens(spark, folder):
    docs = read(spark, folder, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] >= sizes[2] >= sizes[3] > 0
    index = corpus_pipeline.STAGES[-1][1](spark, docs, folder).orderBy("start").collect()
    assert len(index) == sizes[-1]
    place = 0
    for r in index:
        assert r.start == place and r.n_tokens >= 1
        place += r.n_tokens


def test_shards_have_whole_slots_and_every_document(spark, folder):
    rows = sharding.shard_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in read(spark, folder, "documents").collect())
    assert {r.law for r in rows} <= {"bytes", "rows", "key"}
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_copies_keep_an_input_column_named_like_their_number(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "s", "mine") for i in range(50)], "doc_id long, text string, source string, copy string")
    assert {r.copy for r in mixing.mix_sources(docs, number=None).collect()} == {"mine"}
    assert min(r.nth for r in mixing.mix_sources(docs, number="nth").collect()) == 1


def test_contaminated_rows_go_and_others_with_their_id_stay(spark):
    item = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, "before " + item), (1, "clean"), (None, item), (None, None)], "doc_id long, text string")
    kept = decontamination.without_contaminated(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert sorted(str(r.text) for r in kept.collect()) == ["None", "clean"]


def test_licenses_of_all_documents(spark, folder):
    assert licenses.scan_document_licenses(spark, folder).count() == read(spark, folder, "documents").count()
