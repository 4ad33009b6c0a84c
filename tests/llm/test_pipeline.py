"""The pipeline's stages pass documents on, and each decision takes effect."""

from pyspark.sql import functions as F

import corpus_pipeline
from tablewise.tables import read_table


def test_stages_in_turn(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    seen = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf01), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        seen.append(docs.count())
    assert seen[0] >= seen[1] > seen[2] > seen[3] == seen[4]
    assert corpus_pipeline.without_near_duplicates(spark, docs, sf01).count() == seen[-1]
    assert corpus_pipeline.without_benchmark(spark, docs, sf01).count() == seen[-1]


def test_stages_take_an_empty_table(spark, sf01):
    docs = read_table(spark, sf01, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf01).count() == 0


def test_documents_without_language_labels_are_kept(spark, sf01):
    docs = read_table(spark, sf01, "documents").limit(50).withColumn("lang", F.lit(None).cast("string"))
    blank = docs.limit(1).withColumn("text", F.lit("12 34"))
    assert corpus_pipeline.known_language(spark, docs.unionByName(blank), sf01).count() == 50


def test_foreign_texts_and_repeated_rows_go(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    changed = docs.limit(3).select((F.col("doc_id") + 10_000_000).alias("doc_id"), F.lit("Привет, как дела, друзья").alias("text"), F.lit(None).cast("string").alias("lang"), "source", "n_chars")
    assert corpus_pipeline.known_language(spark, docs.unionByName(changed), sf01).count() == docs.count()
    few = docs.filter("doc_id < 40")
    twice = few.unionByName(few).unionByName(few.limit(5).withColumn("text", F.lit(None).cast("string")))
    kept = corpus_pipeline.without_near_duplicates(spark, twice, sf01)
    assert kept.count() == kept.select("doc_id").distinct().count() == few.join(kept, "doc_id", "left_semi").count()
    assert kept.count() >= corpus_pipeline.without_near_duplicates(spark, few, sf01).count() > 0


def test_one_document_stays_of_each_chain_of_near_copies(spark, sf01):
    # Invented texts: every text differs from the one before in one word, so that only neighbours are alike.
    texts = [" ".join(f"w{max(k, at)}" if at % 8 == 0 and at < 8 * k else f"w{at}" for at in range(120)) for k in range(12)]
    docs = spark.createDataFrame([*enumerate([*texts, "another text of its own words", "", None])], "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, sf01)
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == [0, 12, 13, 14]
