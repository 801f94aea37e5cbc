"""Stages of the corpus pipeline on a small invented corpus."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": ["the", "er", "wh", "on"], "bb": ["ñe", "ció", "que", "lar"]}


def prose(rng, lang, lines=6):
    return "\n".join(" ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(12)).capitalize() + "." for _ in range(lines))


def junk(rng):
    return "\n".join("".join(rng.choices("$#|%&*<>{}0123456789", k=rng.randint(3, 60))) for _ in range(6))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose in two languages, junk lines labelled bad, a copy, a repeated row, and odd rows."""
    rng = random.Random(5)
    rows = [(i, prose(rng, "ab"[i % 2] * 2), "ab"[i % 2] * 2, ["web", "web", "books"][i % 3], 1) for i in range(120)]
    rows += [(i, junk(rng), "aa", "web", 1) for i in range(200, 240)]
    rows += [(300, rows[0][1], "aa", "web", 1), rows[1], (301, None, None, None, None), (302, "", "aa", None, 0), (None, prose(rng, "aa"), "aa", "books", 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] < 200), 0) for r in rows[:160]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(frame):
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_quality_stage_drops_junk_and_keeps_prose(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, corpus)
    assert kept.columns == docs.columns
    assert set(range(120)) <= set(ids(kept)) and not set(range(200, 240)) & set(ids(kept))


def test_language_stage_drops_texts_without_words(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, corpus)
    assert kept.columns == docs.columns
    assert ids(kept) == [*range(2), *range(1, 120), 300, None]


def test_copy_stage_keeps_one_document_of_each_group(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id < 200 or doc_id = 300 or doc_id is null")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, corpus)
    assert kept.columns == docs.columns and ids(kept) == [*range(120), None]


def test_mix_stage_repeats_or_leaves_out_whole_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id < 120").dropDuplicates(["doc_id"])
    mixed = corpus_pipeline.mix_to_targets(spark, docs, corpus)
    assert mixed.columns == docs.columns
    words = {r.source: r.n for r in mixed.selectExpr("source", "size(split(text, '\\\\s+')) n").groupBy("source").sum("n").toDF("source", "n").collect()}
    # 40 of 120 texts are books, which come first and so weigh 5 of 7 parts.
    assert words["books"] / sum(words.values()) == pytest.approx(5 / 7, abs=0.02)
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 3


def test_whole_run_places_every_kept_document(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    found = set(ids(packed))
    assert found and found <= {*range(120), None} and len(found) > 60


def test_run_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
