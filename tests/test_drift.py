"""Rescued data, inferred types and undeclared fields on tick lines built here."""

import json

from stratum.operators.drift import inferred_types, parse_with_rescue, undeclared_fields
from stratum.sources.schemas import TICK_DDL, ddl_names

# made-up tick lines for the test, including a cut-off line and a JSON array
LINES = [
    ("a.json", '{"event_id":1,"stock_id":"X ","price":2.5,"currency":"usd","nok_id":1,"timestamp":"2024-01-01T00:00:00Z"}'),
    ("a.json", '{"event_id":2,"price":"n/a","exchange":"KVX","volume":12}'),
    ("b.json", '{"event_id":3.5,"price":-1,"timestamp":"yesterday","nested":{"k":[1,2]}}'),
    ("b.json", '{"event_id":4,"price":null,"volume":null}'),
    ("b.json", '{"event_id":5,"pri'),
    ("c.json", "[1,2]"),
]


def test_rescued_data_keeps_original_values(spark):
    df = spark.createDataFrame(LINES, "file_name string, line string")
    rows = parse_with_rescue(df, TICK_DDL).collect()
    rescued = [json.loads(r["_rescued_data"]) if r["_rescued_data"] else None for r in rows]
    assert rescued == [
        None,
        {"price": "n/a", "exchange": "KVX", "volume": 12},
        {"event_id": 3.5, "timestamp": "yesterday", "nested": {"k": [1, 2]}},
        {"volume": None},
        None,
        None,
    ]
    assert rows[0]["stock_id"] == "X " and rows[2]["price"] == -1.0 and rows[2]["event_id"] is None
    assert all(v is None for v in rows[4].asDict().values())


def test_inferred_types_and_undeclared_fields(spark):
    df = spark.createDataFrame(LINES, "file_name string, line string")
    types = {r["column_name"]: r["data_type"] for r in inferred_types(df).collect()}
    assert types["event_id"] == "DOUBLE" and types["price"] == "STRING" and types["volume"] == "BIGINT"
    assert types["timestamp"] == "STRING" and types["nested"] == "STRING"
    extra = sorted(map(tuple, undeclared_fields(df, ddl_names(TICK_DDL)).collect()))
    assert extra == [("a.json", "exchange"), ("a.json", "volume"), ("b.json", "nested"), ("b.json", "volume")]


def test_inference_sample_of_first_files_and_reuse(spark, scratch):
    from stratum.plans.landing import store_inferred_schema

    lines = spark.createDataFrame(
        [
            ("t_1_2024-01-01_000000.json", '{"a":1}'),
            ("t_2_2024-01-02_000000.json", '{"a":2,"b":"x"}'),
        ],
        "file_name string, line string",
    )
    first = store_inferred_schema(spark, lines, f"{scratch}/s", all_strings=False)
    assert sorted(map(tuple, first.collect())) == [("a", "BIGINT"), ("b", "STRING")]
    again = store_inferred_schema(spark, lines, f"{scratch}/s", all_strings=False)
    assert again.count() == 2
