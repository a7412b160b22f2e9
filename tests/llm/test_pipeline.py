"""The corpus pipeline on invented documents."""

import random
from collections import Counter

import corpus_pipeline
from stratum.llm.mixing import mixed_documents

ROWS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and that house water with from", "de": "der und das nicht haus wasser mit von"}


def documents(spark):
    """Two languages, near copies, null, blank and repeated rows, and a made-up address."""
    random.seed(9)
    rows = []
    for i in range(160):
        lang = ("en", "de")[i % 2]
        rows.append((i, " ".join(random.choices(WORDS[lang].split(), k=random.randint(30, 90))) + f" {i}", lang, f"s{i % 3}", 9))
    rows += [(200 + i, rows[0][1] + " more", None, None, None) for i in range(3)]
    rows += [(300, None, "en", "s1", None), (301, " ", None, "s1", 1), (302, "the house of ann@mail.example " * 9, "en", "s1", 1)]
    return spark.createDataFrame([*rows, (302, "the house of ann@mail.example " * 9, "en", "s1", 1)], ROWS)


def test_stages_keep_their_promises(spark, scratch):
    documents(spark).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    tokens = corpus_pipeline.run(spark, scratch).orderBy("training_order").collect()
    ids = Counter(r.doc_id for r in tokens)
    assert not ids.keys() & {200, 201, 202, 300, 301} and len(ids) > 100 and {r.lang for r in tokens} == {"en", "de"}
    assert all(r.ids[0] == 1 and r.ids[-1] == 2 for r in tokens)


def test_training_order_survives_the_files(spark, scratch):
    docs = documents(spark).filter("doc_id < 160")
    planned = {(r.doc_id, r.position) for r in mixed_documents(docs).collect()}
    corpus_pipeline.target_mix(spark, docs, scratch).write.parquet(f"{scratch}/mix")
    back = corpus_pipeline.token_ids(spark, spark.read.parquet(f"{scratch}/mix"), scratch).orderBy("training_order").collect()
    position = {}
    for doc_id, place in sorted(planned, key=lambda p: p[1]):
        position.setdefault(doc_id, []).append(place)
    places = [position[r.doc_id].pop(0) for r in back]
    assert places == sorted(places) and len(places) == len(planned)


def test_no_documents(spark, scratch):
    documents(spark).limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
