"""Group spelling variants: frequent words that differ in one letter.

Two such words have the same letters but for one.  Words are put into blocks by length
and by how many letters of each of six classes they have, and only blocks that one edit
can join are compared.  A matrix product of two blocks' letter counts gives all squared
distances; pairs at most two apart are then compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.common import by_stream, stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
CLASSES = 6
MASK = (1 << 60) - 1
# Words of a block that are multiplied at once; larger blocks are split.
BLOCK = 2048
# Distinct words that a task counts before it hands them on.
HELD = 500_000


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n``: words of Latin letters with at least ``shortest`` letters that occur ``least`` times in all texts.

    Only A to Z are put into lower case.  Null texts have no words; repeated rows count each time.
    """

    def counted(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts: Counter[str] = Counter()
        for (text,) in rows:
            counts.update(WORD.findall((text or "").encode().lower().decode()))  # bytes: ASCII only
            if len(counts) > HELD:
                yield from ((w, n) for w, n in counts.items() if len(w) >= shortest)
                counts.clear()
        yield from ((w, n) for w, n in counts.items() if len(w) >= shortest)

    partial = by_stream(docs.select("text"), counted, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _blocks(words: DataFrame) -> DataFrame:
    """``size, cell, part, words, ns``: words of one length with as many letters of each class.

    A cell is the sum of 256 to the power of each letter's class, so one more or one other
    letter moves it by a known step.
    """
    powers = F.array(*(F.lit(1 << 8 * c) for c in range(CLASSES)))
    add = lambda total, letter: (total + F.element_at(powers, F.ascii(letter) % CLASSES + 1)).bitwiseAND(MASK)
    cell = F.aggregate(F.split("word", ""), F.lit(0).cast("long"), add)
    cells = words.select("word", "n", F.length("word").alias("size"), cell.alias("cell"))
    sizes = cells.groupBy("size", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    parted = cells.join(sizes, ["size", "cell"]).withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    held = parted.groupBy("size", "cell", "part").agg(F.collect_list(F.struct("word", "n")).alias("held"))
    return held.select("size", "cell", "part", F.col("held.word").alias("words"), F.col("held.n").alias("ns"))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words of one length, and how often each word has letters of 32 kinds."""
    codes = np.array(words).view(np.uint32).reshape(len(words), -1)
    kinds = codes % 32 + np.arange(0, 32 * len(words), 32)[:, None]
    counts = np.bincount(kinds.ravel(), minlength=32 * len(words)).reshape(-1, 32)
    return codes, counts.astype(np.float32 if codes.shape[1] < 1024 else np.float64)


def one_edit_apart(one: list[str], other: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs that differ by one letter; the words of ``other`` are as long or one letter longer."""
    (x, p), (y, q) = _letters(one), _letters(other)
    length = x.shape[1]
    # With the squares as further columns, the product is the squared distance itself.
    p = np.hstack([p, (p * p).sum(1, keepdims=True), np.ones((len(p), 1), p.dtype)])
    q = np.hstack([-2 * q, np.ones((len(q), 1), q.dtype), (q * q).sum(1, keepdims=True)])
    found = []
    for start in range(0, len(one), 256):
        i, j = np.nonzero(p[start : start + 256] @ q.T <= 2)
        a, b = x[i + start], y[j]
        if b.shape[1] == length:
            near = (a != b).sum(1) == 1
        else:
            head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
            tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
            near = head + tail >= length
        found.append((i[near] + start, j[near]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: each pair of words one letter apart, in both directions.

    ``words`` has distinct words and their counts ``n``.  One letter is inserted, deleted or replaced.
    """
    blocks = stored(_blocks(words))
    steps = [(0, 0), *((1, 1 << 8 * c) for c in range(CLASSES))]
    steps += [(0, (1 << 8 * c) - (1 << 8 * d)) for c in range(CLASSES) for d in range(c)]
    step = F.explode(F.array(*(F.struct(F.lit(s).alias("size"), F.lit(c).cast("long").alias("cell")) for s, c in steps)))
    moved = blocks.withColumn("step", step).select(
        (F.col("size") + F.col("step.size")).alias("size"),
        (F.col("cell") + F.col("step.cell") + (MASK + 1)).bitwiseAND(MASK).alias("cell"),
        F.when(F.col("step.size") + F.abs("step.cell") == 0, F.col("part")).alias("home"),
        F.col("words").alias("one"),
        F.col("ns").alias("one_ns"),
    )
    # Within a cell, each two parts meet once.
    met = moved.join(blocks, ["size", "cell"]).filter("home IS NULL OR home <= part")

    def compared(rows: Iterator[tuple]) -> Iterator[tuple]:
        for inside, one, one_ns, other, other_ns in rows:
            for i, j in zip(*(k.tolist() for k in one_edit_apart(one, other)), strict=True):
                if not inside or i < j:
                    yield one[i], one_ns[i], other[j], other_ns[j]
                    yield other[j], other_ns[j], one[i], one_ns[i]

    inside = F.coalesce(F.col("home") == F.col("part"), F.lit(False))
    return by_stream(
        met.select(inside, "one", "one_ns", "words", "ns"), compared, "word string, n long, near string, near_n long"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for all words with a form: where its forms end.  Each pass doubles the steps taken."""
    links = stored(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if moved.filter("next IS NOT NULL").isEmpty():
            return links
        links = moved.drop("next")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The usual form of each word of :func:`word_counts`: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent word one letter away (of equals, the first in code-point order)
    if it occurs at least ``ratio`` times as often, else null.  ``root`` follows forms to the last,
    the word itself if it has none.  ``n_near`` counts the words one letter away.

    Null and empty words are left out.  An empty table gives an empty one.
    """
    words = stored(words.filter("word != ''").select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        )
    )
    root = F.coalesce("root", "word").alias("root")
    return forms.join(_roots(forms), "word", "left").select("word", "form", root, "n", "n_near", "form_n")
