"""The article stream widens its table; the responses are made up for these tests."""

import json
import os

from stratum.plans import articles
from stratum.plans.articles import FLAT_COLUMNS
from stratum.sinks.tables import read_table
from stratum.streaming.article_reports import keep_reports, reports
from stratum.streaming.articles import ingest_articles
from stratum.streaming.evolve import run_until_complete

DOC = "response_0_docs_1_"


def deliver(folder, day, *docs):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/articles_{day}_2024-01-0{day}_000000.json", "w") as f:
        f.write(json.dumps({"status": "OK", "response": {"docs": list(docs)}}) + "\n")


def test_new_doc_fields_widen_the_table_once_each(spark, scratch):
    land = f"{scratch}/in"
    run = lambda: ingest_articles(spark, land, f"{scratch}/flat", f"{scratch}/ck", f"{scratch}/schema")
    deliver(land, 1, {"_id": "a", "word_count": 5})
    assert run_until_complete(run) == 0 and run().columns == FLAT_COLUMNS
    deliver(land, 2, {"_id": "b", "keywords": [], "reading_minutes": None})
    images = [{"subType": "x", "subtype": "y"}, {"rank": 1}]
    keywords = [{"kind": "k", "rank": 1, "value": "v"}, {"kind": "k", "rank": 2}, {"rank": "last"}]
    deliver(land, 3, {"_id": "c", "word_count": 7, "reading_minutes": "6 min", "multimedia": images, "keywords": keywords}, {"_id": "d", "reading_minutes": 4})
    deliver(land, 4, {"_id": "e", "colour": "red"})
    assert run_until_complete(run) == 2
    table = run()
    assert table.columns == FLAT_COLUMNS + [
        f"{DOC}colour_2", f"{DOC}reading_minutes_2", f"{DOC}keywords_2_kind_3", f"{DOC}keywords_2_rank_3", f"{DOC}keywords_2_value_3",
    ]
    rows = table.collect()
    assert sorted(r[f"{DOC}_id_2"] for r in rows) == ["a", "b"] + ["c"] * 6 + ["d", "e"]
    assert {(r[f"{DOC}word_count_2"], r[f"{DOC}reading_minutes_2"]) for r in rows if r[f"{DOC}_id_2"] in "cd"} == {(7, None), (None, 4)}
    assert {r[f"{DOC}keywords_2_rank_3"] for r in rows} == {None, 1, 2}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_reports_follow_every_file(spark, scratch):
    land = f"{scratch}/in"
    person = lambda *names: {"original": "By", "person": [{"firstname": n} for n in names]}
    first = {"_id": "a", "word_count": 5, "pub_date": "2024-01-01T10:00:00+0000", "source": "S", "byline": person("x", "y")}
    later = [
        [first, {"_id": "b", "pub_date": None, "headline": {"main": "m"}}, {"word_count": 3, "source": "S"}],
        [first],  # again, unchanged
        [{**first, "byline": person("x", "z"), "multimedia": [{"rank": 1}, {"rank": 2}]}, {"_id": "c", "word_count": 9, "source": "T", "keywords": [{"rank": 1}, {"rank": 2}]}],
        [{"_id": "d", "pub_date": "2024-02-01T10:00:00Z"}, {"_id": "b", "source": "S", "headline": {"main": None, "sub": "m"}}, {"word_count": None, "source": "S"}],
    ]
    for day, docs in enumerate(later, 1):
        deliver(land, day, *docs)
        tables = {}
        run_until_complete(lambda: tables.update(keep_reports(spark, land, f"{scratch}/state", f"{scratch}/wh")))
        dims = [tables[n] for n in (articles.HEADLINE, articles.BYLINE, articles.MULTIMEDIA)]
        rebuilt = reports(articles.report_base(tables[articles.FACT], dims))
        for name, report in rebuilt.items():
            want = sorted(map(repr, report.collect()))
            assert sorted(map(repr, tables[name].collect())) == want, (day, name)
            assert sorted(map(repr, read_table(spark, f"{scratch}/wh", name).collect())) == want
    batches = len(os.listdir(f"{scratch}/state/sums"))
    keep_reports(spark, land, f"{scratch}/state", f"{scratch}/wh")
    assert len(os.listdir(f"{scratch}/state/sums")) == batches == 4  # nothing new, nothing done
