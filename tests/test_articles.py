"""The batch articles job on responses built here, against the joined rows it summarises."""

import json
import os

from pyspark.sql import functions as F

from stratum.functions import day_label, month_label
from stratum.plans import articles as A


def doc(i, day, persons, images, words=100, section="World", offset="+0000"):
    # made-up article search documents for the test
    return {
        "_id": f"id{i}",
        "abstract": f" abstract {i} ",
        "document_type": "article",
        "headline": {"main": f"Head {i}", "kicker": None},
        "byline": {"original": "By Someone", "person": [{"firstname": f"P{k}", "rank": k} for k in range(persons)]},
        "multimedia": [{"rank": k, "subType": "xl", "subtype": "photo", "legacy": {"xlarge": "x"}} for k in range(images)],
        "pub_date": f"2024-0{day}-0{day}T10:00:00{offset}",
        "section_name": section,
        "source": "The Paper",
        "word_count": words,
    }


def write_feed(folder):
    os.makedirs(folder, exist_ok=True)
    pages = [
        {"status": "OK", "copyright": "c", "response": {"docs": [doc(1, 1, 2, 3), doc(2, 1, 0, 0, 50, "Arts", "Z")], "meta": {"hits": 2, "offset": 0, "time": 5}}},
        {"status": "OK", "copyright": "c", "response": {"docs": [doc(1, 1, 2, 3), doc(3, 2, 1, 1, None, offset="+00:00")], "meta": {"hits": 2, "offset": 10, "time": 5}}},
        {"status": "OK", "copyright": "c", "response": {"docs": [], "meta": {"hits": 0, "offset": 20, "time": 1}}},
    ]
    for n, p in enumerate(pages):
        with open(os.path.join(folder, f"articles_1_2024-05-02_000000_p{n}.json"), "w") as f:
            f.write(json.dumps(p) + "\n")


def test_articles_job_matches_joined_rows(spark, scratch):
    land = f"{scratch}/land"
    write_feed(land)
    out = A.run_batch(spark, land, f"{scratch}/wh")
    flat = out[A.FLAT]
    assert flat.columns[:2] == ["copyright_0", "status_0"]
    assert [c for c in A.FLAT_COLUMNS if c in flat.columns] == flat.columns[: len(set(A.FLAT_COLUMNS) & set(flat.columns))]
    assert "response_0_docs_1_multimedia_2_subtype_3_2" in flat.columns
    assert "response_0_docs_1_byline_2_person_3_firstname_4" in flat.columns
    # article 1: 2 persons x 3 images = 6 flat rows, delivered twice
    assert flat.where(F.col("response_0_docs_1__id_2") == "id1").count() == 12
    fact = out[A.FACT]
    assert fact.count() == flat.count()
    assert fact.where("article_id = 'id2'").first()["pub_date"].isoformat() == "2024-01-01T10:00:00"
    dims = [out[A.HEADLINE], out[A.BYLINE], out[A.MULTIMEDIA]]
    assert out[A.BYLINE].where("article_id = 'id1'").count() == 2
    assert out[A.MULTIMEDIA].where("article_id = 'id2'").count() == 1
    joined = fact
    for d in dims:
        joined = joined.join(d, "article_id", "left")
    want = joined.groupBy(day_label("pub_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_articles"), F.avg("word_count").alias("avg_word_count")
    )
    assert sorted(map(tuple, out[A.DAILY].collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    want_m = joined.groupBy(month_label("pub_date").alias("month")).agg(F.count(F.lit(1)).alias("total_articles"))
    got_m = out[A.MONTHLY].select("month", "total_articles")
    assert sorted(map(tuple, got_m.collect()), key=str) == sorted(map(tuple, want_m.collect()), key=str)
    want_s = joined.groupBy(day_label("pub_date").alias("date"), "section_name").agg(F.count(F.lit(1)).alias("total_articles"))
    assert sorted(map(tuple, out[A.BY_SECTION].collect()), key=str) == sorted(map(tuple, want_s.collect()), key=str)
    # one article with 2 authors and 3 images on 6 flat rows, delivered twice: 12 x 2 x 3
    day1 = {r["date"]: r["total_articles"] for r in out[A.DAILY].collect()}
    assert day1["2024-01-01"] == 12 * 2 * 3 + 1
    by_article = {r["date"]: r["total_articles"] for r in A.daily_kpis_by_article(fact).collect()}
    assert by_article == {"2024-01-01": 2, "2024-02-02": 1}
