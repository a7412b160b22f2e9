"""Column-name operators and nested flattening on rows built here."""

import json

from stratum.operators.columns import dedupe_names, rename_columns, sanitize_name, unique_names
from stratum.operators.nested import flatten_nested


def test_sanitize_name():
    assert sanitize_name("a.b c/d(e)-f") == "a_b_c_def"


def test_unique_names_skip_taken():
    assert unique_names(["a", "A", "a_2", "b"]) == ["a", "A_3", "a_2", "b"]
    assert unique_names(["subType", "subtype", "SUBTYPE"]) == ["subType", "subtype_2", "SUBTYPE_3"]


def test_rename_and_dedupe(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`x y` int, `X_Y` int, z int")
    assert rename_columns(df, {"z": "zz"}).columns == ["x_y", "X_Y", "zz"]
    assert dedupe_names(df.toDF("a", "A", "b")).columns == ["a", "A_2", "b"]


def _json_df(spark, docs, scratch):
    path = f"{scratch}/docs.json"
    with open(path, "w") as f:
        for d in docs:
            f.write(json.dumps(d) + "\n")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        df = spark.read.json(path)
        return flatten_nested(df).collect(), flatten_nested(df).columns
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_flatten_names_and_fanout(spark, scratch):
    docs = [
        # made up for the test: two persons and three images multiply to six rows
        {"id": 1, "r": {"p": [{"n": "a"}, {"n": "b"}], "m": [{"t": 1, "subType": "x", "subtype": "y"}] * 3}},
        # empty and null arrays give one row of NULLs each
        {"id": 2, "r": {"p": [], "m": None}},
        {"id": 3, "r": None},
    ]
    rows, cols = _json_df(spark, docs, scratch)
    assert cols == ["id_0", "r_0_m_1_subType_2", "r_0_m_1_subtype_2_2", "r_0_m_1_t_2", "r_0_p_1_n_2"]
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id_0"], []).append(r)
    assert len(by_id[1]) == 6
    assert len(by_id[2]) == 1 and by_id[2][0]["r_0_p_1_n_2"] is None
    assert len(by_id[3]) == 1


def test_flatten_breadth_first_order(spark, scratch):
    docs = [{"a": {"b": {"c": 1}, "d": 2}, "e": 3}]
    _, cols = _json_df(spark, docs, scratch)
    assert cols == ["e_0", "a_0_d_1", "a_0_b_1_c_2"]


def test_unique_names_properties():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.sampled_from(["a", "A", "a_2", "A_2", "b", "B_3", "x"]), max_size=12))
    def check(names):
        out = unique_names(names)
        assert len(out) == len(names)
        assert len({n.lower() for n in out}) == len(out)
        seen = set()
        for before, after in zip(names, out):
            if before.lower() not in seen:
                assert after == before
            seen.add(before.lower())

    check()


def test_flatten_sanitizes_top_level_struct_names(spark, scratch):
    docs = [{"a b": {"c-d": 1, "e.f": {"g": "x"}}, "h/i": 2}]
    _, cols = _json_df(spark, docs, scratch)
    assert cols == ["h_i_0", "a_b_0_cd_1", "a_b_0_e_f_1_g_2"]
