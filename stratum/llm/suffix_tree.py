"""Score texts with a probabilistic suffix tree over characters.

A context of up to :data:`DEPTH` bytes becomes a state only if it is frequent and
its next-symbol distribution diverges from that of the context one byte shorter.
Each byte is predicted by the longest suffix that is a state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import stored, table
from stratum.llm.language import held_out
from stratum.llm.superminhash import word_hashes

DEPTH = 4
# Bytes fall into so many classes: the most frequent ones alone, the others together in the last.
CLASSES = 64
_BITS = 6
# Bytes handled at a time.
SLICE = 1 << 22
END = b"\n"


def normal_bytes(text: str | None) -> bytes:
    """A-Z lower-cased words with single blanks between, and an end mark, which no word can hold."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split()) + END


def slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about :data:`SLICE` characters; a longer text is a range of its own."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > SLICE:
            yield first, i
            first, size = i, 0
        size += len(text or "")
    if texts:
        yield first, len(texts)


def context_codes(classes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The last DEPTH byte classes before each byte as one number; texts begin after end marks."""
    mark = classes[-1]
    padded = np.concatenate([np.full(DEPTH, mark), classes]).astype(np.uint32)
    code = np.zeros(len(classes), np.uint32)
    for back in range(DEPTH, 0, -1):
        code = (code << np.uint32(_BITS)) | padded[DEPTH - back : len(padded) - back]
    # What stands before a text does not count: an end mark fills the context behind it.
    since = np.arange(len(classes)) - np.maximum.accumulate(np.where(start, np.arange(len(classes)), 0))
    full = np.uint32(sum(int(mark) << (_BITS * k) for k in range(DEPTH)))
    for known in range(DEPTH):
        early = since == known
        low = np.uint32((1 << (_BITS * known)) - 1)
        code[early] = (code[early] & low) | (full & ~low)
    return code


def encoded(texts: list[str | None], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, their classes, context codes and the start of each text."""
    parts = [normal_bytes(t) for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]])
    first = np.zeros(len(data), bool)
    first[starts] = True
    kinds = classes[data]
    return data, kinds, context_codes(kinds, first), starts


def byte_classes(counts: np.ndarray) -> np.ndarray:
    """A class for each byte: the end mark and the most frequent bytes have one each."""
    counts = counts.astype(np.int64).copy()
    counts[END[0]] = np.iinfo(np.int64).max
    out = np.full(256, CLASSES - 1, np.uint8)
    out[np.argsort(-counts, kind="stable")[: CLASSES - 1]] = np.arange(CLASSES - 1)
    return out


class SuffixTree:
    """States and smoothed next-symbol distributions, flattened to one look-up per byte."""

    def __init__(self, classes: np.ndarray, counts: pd.DataFrame, divergence: float, smoothing: float):
        """``counts``: ``length, context, symbol, n`` of the frequent contexts of every length."""
        self.classes = classes
        total = max(1, int(counts.loc[counts["length"] == 0, "n"].sum()))
        rows, tables = [np.full(CLASSES, 1 / CLASSES)], [{}]
        for length in range(DEPTH + 1):
            found = {}
            for context, group in counts[counts["length"] == length].groupby("context"):
                context = int(context)
                # The state of the context without its first byte; it may be a shorter one.
                parent = 0 if length == 0 else next(
                    tables[k][context & ((1 << (_BITS * (k - 1))) - 1)]
                    for k in range(length, 0, -1)
                    if context & ((1 << (_BITS * (k - 1))) - 1) in tables[k]
                )
                seen = np.zeros(CLASSES)
                seen[group["symbol"].to_numpy()] = group["n"]
                n = seen.sum()
                smooth = (seen + smoothing * rows[parent]) / (n + smoothing)
                gain = n / total * float((smooth * np.log(smooth / rows[parent])).sum())
                if length == 0 or gain >= divergence:
                    found[context] = len(rows)
                    rows.append(smooth)
            tables.append(found)
        self.chances = np.array(rows)
        self.states = tables[1:]

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """The longest state of every possible context code, and log10 chances by state and byte."""
        state = np.full(1 << (_BITS * DEPTH), self.states[0].get(0, 0), np.int32)
        for length in range(1, DEPTH + 1):
            for context, number in self.states[length].items():
                state[context :: 1 << (_BITS * length)] = number
        shared = np.bincount(self.classes, minlength=CLASSES)[self.classes]
        return state, np.log10(self.chances[:, self.classes] / shared).astype(np.float32)


def _statistics(docs: DataFrame) -> DataFrame:
    """``kind, key, n``: counts of words (by hash) and of bytes in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for first, last in slices(texts):
                hashes = [word_hashes(t) for t in texts[first:last]]
                keys, n = np.unique(np.concatenate(hashes), return_counts=True)
                data = np.frombuffer(b"".join(map(normal_bytes, texts[first:last])), np.uint8)
                histogram = np.bincount(data, minlength=256)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([0, 1], [len(keys), 256]).astype(np.int32)),
                        pa.array(np.concatenate([keys.view(np.int64), np.arange(256)])),
                        pa.array(np.concatenate([n, histogram]).astype(np.int64)),
                    ],
                    ["kind", "key", "n"],
                )

    return docs.select("text").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def train_suffix_tree(
    docs: DataFrame, byte_counts: np.ndarray, least: float = 5e-6, divergence: float = 1e-7, smoothing: float = 5.0
) -> SuffixTree:
    """Learn from all texts.  At most ``1 / least`` contexts of each length are frequent, whatever the corpus."""
    classes = byte_classes(byte_counts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for first, last in slices(texts):
                _, kinds, codes, _ = encoded(texts[first:last], classes)
                keys, n = np.unique((codes.astype(np.uint32) << np.uint32(_BITS)) | kinds, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], ["key", "n"])

    full = stored(docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    by_length = full.select(
        F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("length"), (F.col("key") % CLASSES).alias("symbol"), "key", "n"
    )
    context = F.expr(f"shiftright(key, {_BITS}) & (shiftleft(1L, {_BITS} * length) - 1)")
    counts = by_length.groupBy("length", context.alias("context"), "symbol").agg(F.sum("n").alias("n"))
    frequent = (
        counts.groupBy("length", "context")
        .agg(F.sum("n").alias("_all"))
        .filter(F.col("_all") >= least * float(byte_counts.sum()))
        .drop("_all")
    )
    return SuffixTree(classes, counts.join(frequent, ["length", "context"]).toPandas(), divergence, smoothing)


def score_texts(docs: DataFrame, training: DataFrame, group_docs: int = 4000) -> DataFrame:
    """Score every whole text of ``docs`` with models learnt from the texts of ``training``.

    Returns ``doc_id``; ``n_tokens``, words and one end; ``n_known``, those seen in training;
    ``train_tokens``; ``base_score``, the log10 probability under smoothed word frequencies;
    ``score``, the log10 probability under the suffix tree.

    Null and empty texts consist of an end.  Repeated rows are scored alike; other columns
    are ignored.  Without training texts every byte is equally likely.
    """
    counts = stored(_statistics(training))
    rows = counts.filter("kind = 1").toPandas()  # 256 rows
    histogram = np.zeros(256, np.int64)
    histogram[rows["key"]] = rows["n"]
    tree = train_suffix_tree(training, histogram)
    words = counts.filter("kind = 0").select("key", F.col("n").alias("seen"))
    n_words, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    ends = int(histogram[END[0]])
    total, distinct = n_words + ends, distinct + (ends > 0)
    floor = float(np.log10(total + 0.1 * (distinct + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((tree.classes, *_compact(tree)))  # bounded by ``least``
    flattened: dict[int, tuple] = {}

    groups = max(1, -(-docs.count() // group_docs))
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(groups)).alias("part"))

    def vocabulary(group: pa.Table) -> pa.Table:
        found = np.empty(0, np.uint64)
        texts = group.column("text").to_pylist()
        for first, last in slices(texts):
            found = np.union1d(found, np.concatenate([word_hashes(t) for t in texts[first:last]]))
        part = np.full(len(found), group.column("part")[0].as_py())
        return pa.table({"part": pa.array(part, pa.int64()), "key": pa.array(found.view(np.int64))})

    asked = dealt.groupBy("part").applyInArrow(vocabulary, "part long, key long")
    known = asked.join(words, "key").select("part", "key", "seen")

    def score(group: pa.Table, seen: pa.Table) -> pa.Table:
        if not flattened:
            flattened[0] = _expanded(*shared.value)
        classes, state, chances = flattened[0]
        keys = seen.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, count = np.append(keys[order], np.uint64(2**64 - 1)), np.append(seen.column("seen").to_numpy()[order], 0)
        texts, out = group.column("text").to_pylist(), []
        for first, last in slices(texts):
            data, _, codes, starts = encoded(texts[first:last], classes)
            model = np.add.reduceat(chances[state[codes], data].astype(float), starts)
            for text, value in zip(texts[first:last], model, strict=True):
                hashes = word_hashes(text)
                place = np.searchsorted(keys, hashes)
                c = np.append(np.where(keys[place] == hashes, count[place], 0), ends)
                base = float(np.log10(c + 0.1).sum() - len(c) * floor)
                out.append((len(c), int((c > 0).sum()), base, float(value)))
        columns = list(zip(*out, strict=True)) or [[], [], [], []]
        names = ["n_tokens", "n_known", "base_score", "score"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.table(
            {"doc_id": group.column("doc_id"), **{n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)}}
        )

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    scored = dealt.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(score, schema)
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def _compact(tree: SuffixTree) -> tuple:
    return [(k, list(v), list(v.values())) for k, v in enumerate(tree.states)], tree.chances


def _expanded(classes: np.ndarray, states: list, chances: np.ndarray) -> tuple:
    tree = SuffixTree.__new__(SuffixTree)
    tree.classes, tree.chances = classes, chances
    tree.states = [dict(zip(keys, numbers, strict=True)) for _, keys, numbers in states]
    return classes, *tree.flat()


def suffix_tree_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt from nine tenths of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, docs.filter(~held_out(10)))
    return scored.select(
        "doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
