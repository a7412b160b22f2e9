"""Small invented tables, odd rows included; expected values by plain Python."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from stratum.llm import chat, licenses, mixing, privacy, quality
from stratum.llm.pieces import OffsetEncoder, encode_documents, token_digests

ROWS = "doc_id long, text string, lang string, source string, score string, size int"


def rows_of(spark, *texts):
    return spark.createDataFrame([(i, t, "en", "a", "x", 9) for i, t in enumerate(texts)], ROWS)


def odd_rows(spark):
    """Nulls in every column, empty and blank texts, repeated rows, a long text, clashing column names."""
    rows = [(None, "lonely words", None, None, None, None), (1, None, "en", "a", "x", 9), (2, "", "en", None, "x", 9)]
    return spark.createDataFrame([*rows, (3, " \n\t", None, "a", "x", 9), (4, "same", "en", "b", "x", 9), (4, "same", "en", "b", "x", 9), (5, "long " * 50_000, "en", "b", "x", 9)], ROWS)


@pytest.mark.parametrize(
    "operator", [quality.judge_quality, licenses.scan_licenses, privacy.replace_private, mixing.mix_plan]
)
def test_odd_and_empty_tables(spark, operator):
    odd = odd_rows(spark)
    assert operator(odd).count() == odd.count()
    assert operator(odd.limit(0)).count() == 0


def test_quality_counts(spark):
    random.seed(1)
    texts = [" ".join(random.choices("a b cc # d", k=random.randint(1, 60))).replace("d", "d\n") for _ in range(60)]
    got = {r.doc_id: r for r in quality.judge_quality(rows_of(spark, *texts)).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if line.strip()]
        expected = (len(words), text.count("#"), len(lines) - len(set(lines)), len(covered))
        assert (got[i].n_words, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == expected


def test_unusual_documents_fail(spark):
    usual = [f"these are {i} plain words of a text that says nothing new but goes on for long enough to be kept here" for i in range(300)]
    odd = " ".join(f"w{i}###$$$" for i in range(30))
    kept = {r.doc_id: r.kept for r in quality.judge_quality(rows_of(spark, *usual, odd)).collect()}
    assert all(kept[i] for i in range(300)) and not kept[300]


def test_license_places_and_notices(spark):
    texts = ["The MIT-License, or\nthe mit license; not mitlicense", "Licensed under CC BY-NC 4.0.", "éapache license", "x"]
    got = {r.doc_id: r for r in licenses.scan_licenses(rows_of(spark, *texts)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels) == (2, 1, 5, "mit")
    assert (got[1].base_labels, got[1].labels) == ("cc-by", "cc-by,cc-by-nc")
    assert (got[2].n_base, got[2].labels, got[3].first_word, got[3].score) == (0, "", None, 0.0)


def test_wrapped_notices_match_and_scattered_words_do_not(spark):
    mit, bsd = (next(t for _, t in licenses.NOTICES if t.startswith(start)) for start in ("Permission is", "Redistribution"))
    texts = [f"{'word ' * k}{text}".replace(f" {cut}", f"\n{cut}") for k in (0, 7, 30) for text, cut in ((mit, "copy"), (bsd, "without"))]
    scattered = (" filler" * 9 + " ").join(bsd.split())
    got = [r.labels for r in licenses.scan_licenses(rows_of(spark, *texts, scattered)).orderBy("doc_id").collect()]
    assert got == ["mit", "bsd"] * 3 + [""]


def test_licences_with_alike_notices_are_told_apart(spark):
    notice = "This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    work = "This work is licensed under the GNU {}General Public License."
    names = {"gpl": "", "lgpl": "Lesser ", "agpl": "Affero "}
    cases = [(label, "filler " * k + form) for label, name in names.items() for k in range(0, 46, 5) for form in (
        notice.format("program", name), notice.format("library", name), work.format(name), f"SPDX-License-Identifier: {label.upper()}-3.0-only")]
    got = licenses.scan_licenses(rows_of(spark, *(text for _, text in cases))).orderBy("doc_id").collect()
    assert [r.labels for r in got] == [label for label, _ in cases]


def test_notices_equal_brute_force(spark):
    random.seed(2)
    pool = [w for _, t in licenses.NOTICES for w in t.split()] + ["filler"] * 40
    texts = []
    for _ in range(150):  # notices with words dropped, between other words
        words = [w for w in random.choice(licenses.NOTICES)[1].split() if random.random() > 0.05]
        texts.append(" ".join([*random.choices(pool, k=random.randint(0, 30)), *words, *random.choices(pool, k=random.randint(0, 30))]))
    got = licenses.scan_licenses(rows_of(spark, *texts)).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        words, labels = re.findall("[0-9a-z]+", text.lower()), set(filter(None, row.base_labels.split(",")))
        for length in {t[4] for t in licenses.notice_templates()}:
            for start in range(0, len(words), length):
                block, best = set(words[start : start + 2 * length]), {}
                for _, label, tokens, least, n in licenses.notice_templates():
                    both = len(block & set(tokens))
                    variant = label in licenses.VARIANTS
                    if n == length and both >= least and (not variant or block & {licenses.VARIANTS[label], label}):
                        family = "gpl" if variant else label
                        best[family] = max(best.get(family, (False,)), (variant, both / len(tokens), label))
                labels |= {label for *_, label in best.values()}
        assert row.labels == ",".join(sorted(labels))


def test_surrogates_keep_kind_and_identity(spark):
    # Made-up people, addresses and numbers.
    text = "Mr. Ole Dahl (ole.dahl@mail.example, +1 (555) 555-0142, 10.1.2.3) paid with 4111 1111 1111 1111; Mrs. Dahl did not."
    first, again = (r.text for r in privacy.replace_private(rows_of(spark, text, text + "!")).orderBy("doc_id").collect())
    assert again == first + "!"
    for value in ("Dahl", "ole.dahl", "555-0142", "10.1.2.3", "4111 1111"):
        assert value not in first
    found = re.fullmatch(r"Mr\. \w+n (\w+) \(\S+@\S+\.example, \+1 \(\d{3}\) \d{3}-\d{4}, [\d.]+\) paid with ([\d ]{19}); Mrs\. (\w+) did not\.", first)
    assert found and found[1] == found[3]
    digits = [int(c) for c in reversed(found[2].replace(" ", ""))]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_many_surrogates_stay_distinct(spark):
    # Made-up addresses with short names, so that first draws clash.
    texts = [f"{a}{b}@c.example" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    made = [r.text for r in privacy.replace_private(rows_of(spark, *texts)).collect()]
    assert len(set(made)) == len(texts) and not set(made) & set(texts)


def test_entities_inside_names_and_later_mentions(spark):
    # Made-up people and credentials.
    marked = ["DB_PASSWORD=hunter2hunter2", "client_secret=abcdef99", '{"password": "qwertz77"}', "SSN123-45-6789"]
    text = "Frau Anna Berg called. Anna Berg left; Berg said the Bergen office knew. Prof. Dr. Brown ate brown bread, Brown."
    made = [r.text for r in privacy.replace_private(rows_of(spark, *marked, text)).orderBy("doc_id").collect()]
    for new, value in zip(made, ("hunter2", "abcdef99", "qwertz77", "123-45-6789"), strict=False):
        assert value not in new
    assert made[2].startswith('{"password": "') and made[2].endswith('"}')
    found = re.fullmatch(r"Frau (\w+na) (\w+) called\. (\w+) (\w+) left; (\w+) said the Bergen office knew\. Prof\. Dr\. (\w+) ate brown bread, Brown\.", made[4])
    assert found and found[1] == found[3] != "Anna" and found[2] == found[4] == found[5] != "Berg" and found[6] != "Brown"


def test_only_digits_with_a_checksum_are_cards(spark):
    # Made-up numbers; 4111 1111 1111 1111 is the usual test card.
    clean = ["2019 2020 2021 2022", "order 1234567890123456", "at 1700000000001 ms"]
    cards = ["4111 1111 1111 1111 123", "2 4111-1111-1111-1111", "ID4111111111111111", "99 555-123-4567 1"]
    made = privacy.replace_private(rows_of(spark, *clean, *cards)).orderBy("doc_id").collect()
    assert [r.text for r in made[:3]] == clean and [r.n_private for r in made] == [0] * 3 + [1] * 4
    assert made[3].text.endswith(" 123") and made[4].text.startswith("2 ")
    assert not any(re.search("4111.?1111|555-123", r.text) for r in made[3:])


def test_values_without_room_for_others_are_replaced(spark):
    # Made-up secrets without ASCII letters or digits, addresses that differ only in their domain, short numbers.
    texts = ["password: ********", "token: следующий", "-@-.a", "-@-.b", *(f"+100{i:02}" for i in range(100))]
    made = [r.text for r in privacy.replace_private(rows_of(spark, *texts)).orderBy("doc_id").collect()]
    assert re.fullmatch("password: [a-z0-9]{8,}", made[0]) and re.fullmatch("token: [a-z0-9]{9,}", made[1])
    assert len(set(made)) == len(texts) and not set(made) & set(texts)


def test_mix_meets_targets(spark):
    random.seed(2)
    rows = [(i, "w " * random.randint(0, 40), "en", random.choice(["a", "b", "c", "d", None]), "x", 1) for i in range(400)]
    got = mixing.mix_plan(spark.createDataFrame(rows, ROWS)).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    expected, open_ = {}, dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True))
    while True:  # give out the rest by weight until no source is above its limit
        rest = sum(sizes.values()) - sum(expected.values())
        shares = {s: rest * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in open_ if shares[s] > 3 * sizes[s]]
        if not over:
            break
        for s in over:
            expected[s] = 3 * sizes[s]
            del open_[s]
    expected |= shares
    for s in sizes:
        assert target[s] == pytest.approx(expected[s]) and abs(taken[s] - target[s]) <= 1


def test_mixed_documents_follow_the_plan(spark):
    docs = rows_of(spark, *(f"one two three {i}" for i in range(50)))
    mixed = mixing.mixed_documents(docs).collect()
    assert [r.position for r in mixed] == sorted(r.position for r in mixed) and len(mixed) == 50


def test_every_taken_document_has_a_position(spark, scratch):
    docs = [(i, "one two three", "en", "abc"[i % 3], "x", 1) for i in range(90)] + [(90, "", "en", "a", "x", 1)]
    spark.createDataFrame(docs, ROWS).write.parquet(f"{scratch}/documents.parquet")
    got = mixing.mix_query(spark, scratch).collect()
    due = [r.position for r in got if r.taken]
    assert len(got) == 91 and due == sorted(due) and min(due) == 0 and 0.5 < max(due) <= 1
    assert all((r.position is None) == (r.taken == 0) for r in got)


CONTROL = ["</turn>", "<turn ", "\\", "\n", "a", " ", "\\</turn>"]


def test_chat_round_trip(spark):
    random.seed(3)
    turns = [(c, t, random.choice(["user", "assistant", "odd>role\n"]), "".join(random.choices(CONTROL, k=6))) for c in range(40) for t in range(5)]
    turns += [(99, None, None, None), (99, 0, "assistant", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(df.repartition(7))
    for r in formatted.collect():
        source = [(x[2] or "", x[3] or "") for x in turns if x[0] == r.conv_id]
        parsed = chat.parse(r.text)
        assert [t[:2] for t in parsed] == source
        assert r.loss == [place for role, _, *span in parsed if role == "assistant" for place in span]
    back = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for conv, r in back.items():
        learnt = "".join(x[3] or "" for x in turns if x[0] == conv and x[2] == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert back[99].n_turns == 2 and back[99].loss_sha256 == hashlib.sha256(b"x").hexdigest()
    assert chat.read_back(chat.format_conversations(df.limit(0))).count() == 0


def test_pieces_equal_the_library_and_tile_the_text(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = OffsetEncoder(model)
    random.seed(4)
    texts = ["", *("".join(random.choices("  ▁ab thé中\n0<s>", k=20)) for _ in range(200))]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        proto = encoder.library.encode(text, return_type="proto")
        assert ids.tolist() == [p.id for p in proto.pieces]
        spans = encoder.spans(text, ids)
        encoder.plain, plain = False, encoder.plain
        assert np.array_equal(spans, encoder.spans(text, ids))
        encoder.plain = plain
        assert not len(ids) or (spans[0, 0] == 0 and spans[-1, 1] == len(text.encode()))
    odd = odd_rows(spark)
    assert token_digests(odd, model).count() == encode_documents(odd, model, "doc_id", "score").count() == odd.count()
