import os

import pytest

import corpus_pipeline


def test_stages_from_documents_to_batches(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    batches = corpus_pipeline.run(spark, base)
    ids = {r.doc_id for r in batches.select("doc_id").distinct().collect()}
    docs = spark.read.parquet(f"{base}/documents.parquet").count()
    assert 0 < len(ids) < docs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with small tables: labels follow capital letters, and the benchmark holds one question."""
    base = str(tmp_path_factory.mktemp("stages"))
    question = "How many red apples does the farmer sell when every basket holds twelve of them and nine baskets go?"
    spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base, question


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "en") for i, t in texts], "doc_id long, text string, source string, lang string")


def test_quality_stage(spark, tables):
    good, bad = "plain words make a calm line of text here", "BUY NOW!!! CHEAP!!! CLICK HERE!!! $$$ WIN!!!"
    odd = [(1000, None), (1001, ""), (None, good), (1003, good), (1003, good), (1004, bad)]
    docs = _docs(spark, [(i, f"{good if i % 2 else bad} {i}") for i in range(200)] + odd)
    kept = corpus_pipeline.keep_good(spark, docs, tables[0])
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and ids.count(1003) == 2 and None in ids and 1004 not in ids
    assert {i for i in ids if i is not None and i < 200} == set(range(1, 200, 2))


def test_stages_keep_rows_they_do_not_concern(spark, tables):
    base, question = tables
    # The credential is made up for the test.
    secret = "password = " + "Zk4" * 8
    copy = "one two three four five six seven eight"
    docs = _docs(spark, [(1, None), (2, ""), (None, copy), (3, copy), (3, copy), (4, copy), (5, f"Well. {question}"), (6, secret)])

    def rows(stage):
        result = stage(spark, docs, base)
        assert result.columns == docs.columns
        return sorted(((r.doc_id or 0, r.text) for r in result.collect()), key=str)

    every = sorted(((r.doc_id or 0, r.text) for r in docs.collect()), key=str)
    assert rows(corpus_pipeline.keep_one_of_near_duplicates) == [r for r in every if r[0] != 4]
    assert rows(corpus_pipeline.remove_benchmark_items) == [r for r in every if r[0] != 5]
    assert rows(corpus_pipeline.mask_live_secrets) == sorted([r for r in every if r[0] != 6] + [(6, "[SECRET]")], key=str)
    packed = corpus_pipeline.pack_batches(spark, docs, base).groupBy("doc_id").count()
    assert dict(packed.collect()) == {None: 1, 3: 2, 4: 1, 5: 1, 6: 1}
