"""Operators that learn or search, against brute force or held-out texts."""

import math
import random
from collections import Counter

import numpy as np

from stratum.llm.grouping import components
from stratum.llm.language import UNKNOWN, identify, train_language_model
from stratum.llm.near_copies import likely_pairs, near_copies
from stratum.llm.neighbours import nearest_neighbours
from stratum.llm.suffix_tree import score_texts

DOCS = "doc_id long, text string, lang string"


def test_near_copies_equal_brute_force(spark):
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = random.choices(vocabulary, k=random.choice([3, 40, 120]))
        texts += [" ".join(random.choice(vocabulary) if random.random() < 0.02 else w for w in base) for _ in range(12)]
    texts += [None, "", " \n", "one", "ONE", "one two", texts[0], "long " * 30_000]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_copies(spark.createDataFrame([*rows, (None, "one", None)], DOCS)).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    for i, found in enumerate(sets):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(found), group[i], group[i] == i)
    assert got[None].component_id is None and got[None].kept
    assert near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_bands_alike_by_chance_lose_no_pair(spark):
    # Three signatures share band 5; the bytes of band 0 agree too, its keys do not.
    slots = [bytes([7] * 128)] * 3
    keys = [np.array([i if k == 0 else k for k in range(32)]).astype(np.int64) for i in (100, 200, 300)]
    for k in keys:
        k[1:5] += k[0]
    rows = [(5, 5, 3, i, i, keys[i].tobytes(), slots[i], bytes(1024)) for i in range(3)]
    schema = "band long, number int, n long, id long, group long, keys binary, slots binary, wide binary"
    found = likely_pairs(spark.createDataFrame(rows, schema), 0.75).collect()
    assert sorted((r.a, r.b) for r in found) == [(0, 1), (0, 2), (1, 2)]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 103), (103, 101), (7, 7)]
    random.Random(6).shuffle(links)
    found = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long").repartition(9)).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 103: 100, 101: 100}


def test_language_of_held_out_texts(spark):
    random.seed(7)
    letters = {"xx": "abcde ", "yy": "defgh ", "zz": "жзикл "}
    text = lambda lang: "".join(random.choices(letters[lang], k=80))
    train = spark.createDataFrame([(i, text(x), x) for i in range(40) for x in letters], DOCS)
    model = train_language_model(train, per_language=30)
    asked = [(i, text(x), x) for i in range(20) for x in letters] + [(-1, None, None), (-2, "12 !", "xx")]
    got = identify(spark.createDataFrame(asked, DOCS), model, "doc_id", "lang").collect()
    assert all(r.lang_pred == (r.lang if r.doc_id >= 0 else UNKNOWN) for r in got)
    nothing = identify(train, train_language_model(train.limit(0)), "doc_id")
    assert {r.lang_pred for r in nothing.collect()} == {UNKNOWN}


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(8)
    data = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    data[100:140] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (None, [1.0] * 24), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = Counter()
    got = nearest_neighbours(df, df.filter("vec_id % 20 = 0")).collect()
    for r in got:
        scores = data @ data[r.query_id]
        order = [i for i in np.lexsort((np.arange(len(data)), -scores.round(9))) if i != r.query_id][:20]
        assert math.isclose(r.score, scores[r.vec_id], rel_tol=1e-9)
        found[r.query_id] += r.vec_id in order
    assert len(found) == 75 and len(got) == 1500 and sum(found.values()) >= 0.9 * len(got)
    assert nearest_neighbours(df.limit(0), df).count() == 0
    few = nearest_neighbours(df.filter("vec_id < 5"), df.filter("vec_id = 0")).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]


def test_scores_are_log_probabilities(spark):
    random.seed(9)
    words = ["the", "cat", "Cat", "sat", "dog"]
    texts = [" ".join(random.choices(words, k=random.randint(0, 30))) for _ in range(80)] + [None, "qqq zzz"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    train = docs.filter("doc_id < 60")
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    seen = Counter(w for t in tokens[:60] for w in t)
    total, distinct = sum(seen.values()), len(seen)
    got = {r.doc_id: r for r in score_texts(docs, train).collect()}
    for i, t in enumerate(tokens):
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(seen[w] > 0 for w in t), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
    held_out = range(60, 80)
    assert sum(got[i].score for i in held_out) > 8 * -sum(len(t) for t in tokens[60:80]) / 8
    assert got[81].score < got[60].score / max(1, len(texts[60])) * len(texts[81])
    assert score_texts(docs, docs.limit(0)).count() == len(texts)
    assert score_texts(docs.limit(0), docs).count() == 0
