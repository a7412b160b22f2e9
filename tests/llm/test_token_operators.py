"""Fill-in-middle, packing and spelling variants on small invented tables; expected values by plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratum.llm.infill import infill_digests, infill_pieces, infill_texts
from stratum.llm.packing import first_fit, pack_documents
from stratum.llm.spelling import spelling_variants, word_counts

ROWS = "doc_id long, text string, form string, position string, ids int"


@pytest.fixture
def odd(spark):
    """Nulls in every column, empty, marked and very long texts, repeated rows and ids, columns with the operators' names."""
    texts = [None, "", " ", "a<P>b", "Ünder 1st\r\n x𝄞y", "word " * 30_000, "<|endoftext|>, don't. A.,", "x" * 9_000]
    rows = [(i, t, "f", "p", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None, None, None), (None, "no id", None, None, None), *rows[-3:], (4, "other text", "f", "p", 1)], ROWS)


def infilled(text, doc_id):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark, odd):
    random.seed(5)
    more = [(i, "".join(random.choices(["ab", " ", "é", "<", "S>", "\n"], k=random.randint(0, 40))), "", "", 0) for i in range(100, 400)]
    docs = odd.union(spark.createDataFrame(more, ROWS)).repartition(5)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    pieces = infill_pieces(docs)
    assert Counter((r.doc_id, r.form, r.text) for r in infill_texts(pieces).collect()) == Counter(
        (i, (x := infilled(t, i))[1], x[4]) for i, t in rows
    )
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = Counter((i, *(x := infilled(t, i))[:4], sha(x[4]), sha(t)) for i, t in rows)
    assert Counter(map(tuple, infill_digests(pieces).collect())) == expected
    assert {r.form for r in pieces.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    assert infill_digests(infill_pieces(docs.limit(0))).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    random.seed(6)
    for n in (0, 1, 2, 50, 300):
        sizes, free, expected = [random.randint(1, 100) for _ in range(n)], [100] * n, []
        for size in sizes:
            expected.append(next(i for i, f in enumerate(free) if f >= size))
            free[expected[-1]] -= size
        assert first_fit(sizes, 100) == expected


def test_packing(spark, odd):
    random.seed(7)
    more = [(i, " ".join(random.choices(["Word", "word,", "it's", "12", "é.", "ÉTÉ", "..."], k=random.randint(0, 900))), "", "", 0) for i in range(100, 300)]
    docs = odd.union(spark.createDataFrame(more, ROWS)).repartition(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path).collect():
        documents[r.doc_id].append((r.start, r.length, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    source = defaultdict(list)
    for r in docs.collect():
        source[r.doc_id].append([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])
    assert documents.keys() == source.keys()
    for doc_id, texts in source.items():
        if len(texts) == 1:
            pieces = sorted(documents[doc_id])
            assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces[:-1])]).tolist()
            assert [i for p in pieces for i in p[2]] == texts[0] and {p[3] for p in pieces} == {len(texts[0])}
        assert Counter(i for p in documents[doc_id] for i in p[2]) == Counter(i for t in texts for i in t)
    padding = total = 0
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)]).tolist()
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048
        padding += 2048 - ends[-1] if ends[-1] & (ends[-1] - 1) else 0
        total += ends[-1]
    assert padding < 0.02 * total
    assert pack_documents(docs.limit(0), path).count() == 0


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark, odd):
    random.seed(8)
    letters = "abgÀàzé"  # a, g and z, À and à share a class or a kind
    texts = [" ".join("".join(random.choices(letters, range(7, 0, -1), k=random.randint(4, 6))) for _ in range(4000)) for _ in range(5)]
    texts += ["Spelling spelling SPELLING speling " * 9, "spelin " * 3, "q" * 1500 + " ", ("q" * 1500 + " ") * 7, ("q" * 1501 + " ") * 3]
    docs = odd.union(spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], ROWS))
    counts = Counter()
    for r in docs.collect():
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""))
    n = {w: k for w, k in counts.items() if len(w) >= 5 and k >= 3}
    links = {w: [v for v in n if abs(len(v) - len(w)) < 2 and near(v, w)] for w in n}
    form = {w: f if links[w] and n[f := min(links[w], key=lambda v: (-n[v], v))] >= 2 * k else None for w, k in n.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling_variants(word_counts(docs)).collect()
    expected = {(w, form[w], root(w), n[w], len(links[w]), n.get(form[w])) for w in n}
    assert len(got) == len(n) > 500 and set(map(tuple, got)) == expected and any(form[f] for f in form.values() if f)
    assert spelling_variants(word_counts(docs.limit(0))).count() == 0
