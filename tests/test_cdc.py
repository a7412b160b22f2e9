"""Change-data capture on small feeds built here, checked against brute force."""

import random

from pyspark.sql import functions as F

from stratum.plans import vendors as V

SCHEMA = "VendorID int, name string, city string, email string, ownerID int, operation string, sequenceNum int"


def feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_history_ties_deletes_and_reinsert(spark):
    # made-up vendors for the test
    ev = feed(
        spark,
        [
            (1, "A", "x", None, 1, "INSERT", 1),
            (1, "A", "x", None, 1, "UPDATE", 2),  # no change: opens nothing
            (1, "B", "x", None, 1, "UPDATE", 3),
            (1, "C", "x", None, 1, "UPDATE", 3),  # tie: greatest payload wins
            (1, None, None, None, None, "DELETE", 5),
            (1, "D", "y", None, 2, "INSERT", 7),  # re-inserted after a gap
            (2, "E", "z", None, 3, "INSERT", 4),
            (2, "F", "z", None, 3, "UPDATE", 6),
            (2, None, None, None, None, "DELETE", 6),  # delete wins its tie
            (None, None, None, None, None, "TRUNCATE", 0),
        ],
    )
    for width in (None, 2):
        assert rows_of(V.vendor_history(ev, width=width)) == [
            (1, "A", "x", None, 1, 1, 3),
            (1, "C", "x", None, 1, 3, 5),
            (1, "D", "y", None, 2, 7, None),
            (2, "E", "z", None, 3, 4, 6),
        ]


def test_latest_truncate_and_ignore_nulls(spark):
    ev = feed(
        spark,
        [
            (1, "A", "x", "a@x", 1, "INSERT", 1),
            (None, None, None, None, None, "TRUNCATE", 2),
            (2, "B", "y", "b@y", 2, "INSERT", 3),
            (2, None, "w", None, 2, "UPDATE", 4),
            (3, "C", "q", None, 3, "INSERT", 3),
            (3, None, None, None, None, "DELETE", 5),
        ],
    )
    assert rows_of(V.latest_vendors(ev)) == [(2, None, "w", None, 2)]
    assert rows_of(V.latest_vendors_ignore_nulls(ev)) == [(2, "B", "w", "b@y", 2)]


def test_untracked_email_keeps_last_value(spark):
    ev = feed(
        spark,
        [
            (1, "A", "x", "e1", 1, "INSERT", 1),
            (1, "A", "x", "e2", 1, "UPDATE", 2),
            (1, "A", "x", None, 1, "UPDATE", 3),
            (1, "B", "x", "e4", 1, "UPDATE", 4),
        ],
    )
    assert rows_of(V.vendor_history_untracked(ev, width=2)) == [
        (1, "A", "x", None, 1, 1, 4),
        (1, "B", "x", "e4", 1, 4, None),
    ]


def brute_history(rows):
    """Type 2 history by walking each key's events in Python."""
    by_key = {}
    for r in rows:
        if r[5] == "TRUNCATE":
            continue
        by_key.setdefault(r[0], {}).setdefault(r[6], []).append(r)
    out = []
    for key, seqs in by_key.items():
        events = []
        for s in sorted(seqs):
            cands = seqs[s]

            def rank(r):
                return (r[5] == "DELETE",) + tuple((v is not None, v) for v in r[1:5])

            events.append(max(cands, key=rank))
        open_row, prev = None, None
        for e in events:
            is_del = e[5] == "DELETE"
            opens = not is_del and (prev is None or prev[5] == "DELETE" or tuple(prev[1:5]) != tuple(e[1:5]))
            if (opens or is_del) and open_row is not None:
                out.append(open_row[:-1] + (e[6],))
                open_row = None
            if opens:
                open_row = (key, *e[1:5], e[6], None)
            prev = e
        if open_row is not None:
            out.append(open_row)
    return sorted(out, key=lambda r: (r[0], r[5]))


def test_history_matches_brute_force_on_random_feeds(spark):
    rnd = random.Random(7)
    names = ["A", "B", None]
    for trial in range(3):
        rows = []
        for _ in range(60):
            op = rnd.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
            payload = (rnd.choice(names), rnd.choice(["x", "y"]), None, rnd.choice([1, 2]))
            if op == "DELETE":
                payload = (None, None, None, None)
            rows.append((rnd.choice([1, 2, 3]), *payload, op, rnd.randint(1, 40)))
        got = sorted((tuple(r) for r in V.vendor_history(feed(spark, rows), width=rnd.choice([None, 3, 10])).collect()),
                     key=lambda r: (r[0], r[5]))
        assert got == brute_history(rows), f"trial {trial}"


def test_history_by_arrival_uses_file_stamp(spark):
    rows = [
        (1, "A", "x", None, 1, "INSERT", 5, "vendor_1_2024-01-01_000000.csv"),
        (1, "B", "x", None, 1, "UPDATE", 1, "vendor_2_2024-02-01_000000.csv"),  # late: applies on delivery
    ]
    df = spark.createDataFrame(rows, SCHEMA + ", file_name string")
    got = V.vendor_history_by_arrival(df).orderBy("__START_AT").select("name", F.date_format("__START_AT", "yyyy-MM")).collect()
    assert [tuple(r) for r in got] == [("A", "2024-01"), ("B", "2024-02")]


def test_bucketed_and_plain_ordering_agree_on_delivered_feeds(spark, data_root):
    from stratum.plans import prices as P

    tables = f"{data_root}/sf0.01"
    changes = V.delivered_changes(spark, tables)
    plain = rows_of(V.vendor_history(changes, width=None))
    assert rows_of(V.vendor_history(changes, width=40)) == plain
    assert rows_of(V.vendor_history_untracked(changes, width=40)) == rows_of(
        V.vendor_history_untracked(changes, width=None)
    )
    rates = P.delivered_rates(spark, tables)
    assert rows_of(P.rate_history(rates, width=3600)) == rows_of(P.rate_history(rates, width=None))


def test_history_by_arrival_bucketed_equals_plain(spark, data_root):
    changes = V.delivered_changes(spark, f"{data_root}/sf0.01", with_file=True)
    plain = rows_of(V.vendor_history_by_arrival(changes, width=None))
    assert rows_of(V.vendor_history_by_arrival(changes, width=3 * 86400)) == plain


def test_with_neighbors_bucketed_equals_plain_window(spark):
    from stratum.operators.sequence import with_neighbors

    rnd = random.Random(3)
    for trial in range(4):
        # one hot key, a few cold ones and a NULL key; sequence numbers unique per key
        rows = []
        for key, n in ((1, 200), (2, 7), (None, 5), (3, 1)):
            for s in rnd.sample(range(10_000), n):
                rows.append((key, s, rnd.choice(["a", "b", None])))
        df = spark.createDataFrame(rows, "k int, s int, v string")
        plain = with_neighbors(df, ["k"], "s", ["v"], width=None)
        bucketed = with_neighbors(df, ["k"], "s", ["v"], width=rnd.choice([1, 50, 700, 20_000]))
        assert rows_of(bucketed.select("k", "s", "v", "_prev", "_next")) == rows_of(
            plain.select("k", "s", "v", "_prev", "_next")
        ), f"trial {trial}"
