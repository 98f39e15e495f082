import corpus_pipeline
from murmur.llm.common import in_file_order
from murmur.llm.mixing import mixed
from murmur.llm.sentencepieces import codec, model_file


def test_all_stages_run_and_keep_clean_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01).persist()
        assert docs.columns == columns
        counts.append(docs.count())
    read, harmless, distinct, dissimilar, mixed = counts
    assert read > harmless > distinct > dissimilar > 0.7 * read and mixed >= dissimilar
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, sf01).collect()
    assert len(rows) == mixed and len({row.doc_id for row in rows}) == dissimilar
    texts = {row.doc_id: row.text for row in docs.select("doc_id", "text").distinct().collect()}
    assert all(codec(model_file()).decode(row.ids) == texts[row.doc_id] for row in rows[:200])


def test_run(spark, scratch_dir):
    rows = [(i, f"text number {i} " * 5, "en", f"s{i % 2}", 80) for i in range(30)] + [(99, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert {row.doc_id for row in corpus_pipeline.run(spark, scratch_dir).collect()} == {*range(30), 99}


def test_training_order_survives_writing(spark, scratch_dir):
    rows = [(i, f"text number {i} " * (1 + i % 7 * 40), f"s{i % 3}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    stage = dict(corpus_pipeline.STAGES)
    stage["source weights"](spark, docs, "").write.parquet(f"{scratch_dir}/mixed")
    # Read in files of uneven size, which Spark takes largest first.
    pieces = stage["piece ids"](spark, spark.read.parquet(f"{scratch_dir}/mixed"), "")
    found = [row.doc_id for row in pieces.orderBy("file_part", "file_row").collect()]
    assert found == [row.row.doc_id for row in mixed(docs).orderBy("place").collect()]
    assert in_file_order(docs).where("file_part is null and file_row is null").count() == 900
