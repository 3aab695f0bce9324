"""The jobs over a folder of tables, and the corpus pipeline on rows with gaps and repeats."""

from __future__ import annotations

import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plover.llm import decontamination, language, main_text, personal_data, quality, segmentation, similarity_join, top_k, toxicity, url_filter


@pytest.mark.parametrize("job,folds,held,label", [(toxicity.document_toxicity, 5, 0, "toxic"), (quality.document_quality, 3, 1, "quality")])
def test_classified_documents(spark, small_dir, job, folds, held, label):
    got = job(spark, small_dir).toPandas()
    assert list(got.columns[:4]) == ["doc_id", "held_out", "score", "predicted"]
    assert sorted(got["doc_id"]) == sorted(r.doc_id for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect())
    assert (got["held_out"] == [zlib.crc32(str(i).encode()) % folds == held for i in got["doc_id"]]).all()
    assert got["score"].between(0, 1).all() and (got["predicted"] == (got["score"] >= 0.5)).all()


def test_labels_of_the_fold_kept_aside_are_not_learned(spark, small_dir, tmp_path):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    aside = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("toxic", F.when(aside, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(f"{tmp_path}/labels.parquet")
    scores = [{r.doc_id: r.score for r in toxicity.document_toxicity(spark, str(d)).collect()} for d in (small_dir, tmp_path)]
    assert scores[0] == pytest.approx(scores[1])


def test_languages_of_documents(spark, small_dir):
    got = {r.doc_id: r for r in language.document_languages(spark, small_dir).collect()}
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    right = [got[d.doc_id].lang_pred == d.lang for d in documents if d.lang and d.text and got[d.doc_id].held_out]
    assert len(got) == len(documents) and sum(right) > 0.9 * len(right) > 0
    assert all(got[d.doc_id].held_out == (zlib.crc32(str(d.doc_id).encode()) % 4 == 2) for d in documents)


def test_rows_and_columns_of_the_other_jobs(spark, small_dir):
    def found(job, table, key):
        got = job(spark, small_dir).toPandas()
        assert set(got[key]) <= {r[0] for r in spark.read.parquet(f"{small_dir}/{table}.parquet").select(key if key != "query_id" else "vec_id").collect()}
        return got

    n = {t: spark.read.parquet(f"{small_dir}/{t}.parquet").count() for t in ("documents", "pages")}
    assert len(found(personal_data.document_personal_data, "documents", "doc_id")) == n["documents"]
    assert len(found(similarity_join.near_duplicates, "documents", "doc_id")) == n["documents"]
    verdicts, texts = found(url_filter.page_verdicts, "pages", "page_id"), found(main_text.page_texts, "pages", "page_id")
    assert len(verdicts) == len(texts) == n["pages"] and set(verdicts["verdict"]) <= {"allow", "block"}
    assert (texts["n_chars"] == texts["text"].str.len()).all() and texts["n_chars"].median() > 0
    nearest = found(top_k.nearest_embeddings, "embeddings", "query_id")
    assert (nearest["query_id"] % 100 == 0).all() and (nearest.groupby("query_id")["rank"].max() == 10).all()
    assert len(found(decontamination.benchmark_leaks, "documents", "doc_id")) > 0


def test_pipeline_with_gaps_and_repeats(spark, small_dir, tmp_path):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (900_001, "", "en", "x", 0), (None, "one two three", None, "x", 13)], documents.schema)
    rows = documents.union(documents.limit(20)).union(odd)
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    docs, sizes = spark.read.parquet(f"{tmp_path}/documents.parquet"), [rows.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/out{k}")
        docs = spark.read.parquet(f"{tmp_path}/out{k}")
        sizes.append(docs.count())
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == documents.columns
            last = docs
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.4 * sizes[0]
    assert last.groupBy("text").count().where("count > 1").count() == 0
    assert not any(re.search(r"[\w.]+@[\w-]+\.\w", r.text or "") for r in last.collect())
    assert docs.select("doc_id").distinct().count() == last.select("doc_id").distinct().count()
    assert segmentation.document_encodings(spark, str(tmp_path)).count() >= rows.where("text <> ''").count()
