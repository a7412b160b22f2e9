"""Near-duplicate documents by SuperMinHash signatures.

Equal shingle sets are grouped first.  Sets whose signatures agree in a band are
candidates; each is compared on its full shingles with the smallest id of its band,
which settles large groups of copies with few comparisons.  Where a band still
holds several groups, signatures are compared across them and likely pairs are
verified too, so no link between groups is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import by_batch, by_stream, stored, table
from stratum.llm.grouping import components
from stratum.llm.superminhash import band_keys, shingle_set, signature, similarity

# With 32 bands of 4 slots, a pair of similarity 0.75 shares none once in 190,000 times.
SLOTS, BAND = 128, 4
# A signature's estimate is below the true similarity by more than this once in 100,000 times.
MARGIN = 0.16
# Pairs of different groups that pass this are estimated again with so many more slots.
WIDE, WIDE_MARGIN = 1024, 0.06
# Members of one band that one task compares with each other.
CHUNK = 2048


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles``, a digest of the shingle set, band keys (also as bytes), and the signature at a byte a slot."""

    def sketch(texts: list[str | None]) -> dict:
        out: dict = {"n_shingles": [], "digest": [], "bands": [], "keys": [], "slots": []}
        for text in texts:
            found = shingle_set(text, width)
            out["n_shingles"].append(len(found))
            if len(found):
                sig = signature(found, SLOTS)
                out["digest"].append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                out["bands"].append(keys := band_keys(sig, BAND))
                out["keys"].append(keys.tobytes())
                out["slots"].append(sig.astype(np.uint8).tobytes())
            else:
                for name in ("digest", "bands", "keys", "slots"):
                    out[name].append(None)
        return out

    schema = "n_shingles long, digest binary, bands array<long>, keys binary, slots binary"
    return by_batch(docs, sketch, schema, ["text"], ["doc_id"])


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough; ``texts`` has ``id, text``."""

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        last, own = None, None  # rows come grouped by a
        for a, b, text_a, text_b in rows:
            if a != last:
                last, own = a, shingle_set(text_a, width)
            both, all_ = similarity(own, shingle_set(text_b, width))
            if 100 * both >= percent * all_:
                yield a, b

    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(other, "b").join(one, "a").select("a", "b", "text_a", "text_b")
    return by_stream(joined, compare, "a long, b long")


def wide_signatures(texts: DataFrame, width: int) -> DataFrame:
    """``id`` and a signature of :data:`WIDE` slots at a byte a slot."""

    def sketch(found: list[str]) -> dict:
        return {"wide": [signature(shingle_set(t, width), WIDE).astype(np.uint8).tobytes() for t in found]}

    return by_batch(texts, sketch, "wide binary", ["text"], ["id"])


def likely_pairs(members: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` of one band but different groups that may reach the similarity ``least``.

    ``members`` has ``band``, its ``number`` and size ``n``, and ``id, group, keys, slots, wide``.
    Large bands are cut into chunks, and every pair of chunks is a task's work of bounded size.
    """
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    dealt = (
        members.withColumn("own", F.pmod(F.xxhash64("id"), chunks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select(
            "band",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            *("number", "id", "group", "keys", "slots", "wide"),
        )
    )

    def pairs_of(number: int, ids: np.ndarray, groups: np.ndarray, *tables: np.ndarray):
        names, place, size = np.unique(groups, return_inverse=True, return_counts=True)
        keys, slots, wide = tables
        keys = keys.view(np.int64)
        done = np.zeros(len(ids), bool)
        # All but the largest group are compared with every row that is not done.
        for i in np.flatnonzero(place != size.argmax()) if len(names) > 1 else []:
            done[i] = True
            alike = np.flatnonzero(~done & (place != place[i]) & ((slots == slots[i]).mean(1) >= least - MARGIN))
            # A pair belongs to the first band that it shares; slots of a byte can agree by chance, keys do not.
            alike = alike[(keys[alike] == keys[i]).argmax(1) == number]
            alike = alike[(wide[alike] == wide[i]).mean(1) >= least - WIDE_MARGIN]
            yield np.minimum(ids[alike], ids[i]), np.maximum(ids[alike], ids[i])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []  # rows come sorted by band and chunks

        def batch_of(rows: list) -> Iterator[pa.RecordBatch]:
            number, ids, groups, *sketched = zip(*rows, strict=True)
            tables = (np.frombuffer(b"".join(x), np.uint8).reshape(len(ids), -1) for x in sketched)
            found = list(pairs_of(number[0], np.array(ids), np.array(groups), *tables))
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (now := row[:3]) != key:
                    if len(rows) > 2:  # pairs alone in their band have been compared
                        yield from batch_of(rows)
                    key, rows = now, []
                rows.append(row[3:])
        if len(rows) > 2:
            yield from batch_of(rows)

    return (
        dealt.repartition("band", "low", "high")
        .sortWithinPartitions("band", "low", "high")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def near_copies(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents whose word shingles overlap by at least ``percent`` of their union.

    Returns ``doc_id``; ``n_shingles``, distinct shingles of ``width`` words, A-Z in lower
    case; ``component_id``, the smallest doc_id reachable over links; ``kept``, whether that
    is the document itself.

    A text with fewer words is one shingle.  Null, empty and blank texts have none and are
    linked with nothing.  Rows without doc_id are linked with nothing, have no component and
    are kept.  Rows that repeat a doc_id count as one document.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = stored(sketches(docs, width))
    linkable = sketched.filter("doc_id is not null and digest is not null")
    equal = stored(linkable.groupBy("digest").agg(F.min("doc_id").alias("id")))
    first = linkable.join(equal, (linkable.doc_id == equal.id) & (linkable.digest == equal.digest), "left_semi")
    members = first.select(F.col("doc_id").alias("id"), F.posexplode("bands").alias("number", "band"))
    bands = members.groupBy("band").agg(F.min("id").alias("low"), F.count("*").alias("n")).filter("n > 1")
    shared = stored(members.join(bands, "band"))

    # Compare each member with the smallest id of its band.
    pairs = stored(shared.filter("id != low").select(F.col("low").alias("a"), F.col("id").alias("b")).distinct())
    ids = shared.select("id").distinct()
    texts = stored(docs.withColumnRenamed("doc_id", "id").join(ids, "id", "left_semi"))
    links = stored(verified(pairs, texts, width, percent))
    groups = components(links)

    # Compare what is still apart in the bands that hold several groups.
    grouped = shared.filter("n > 2").join(groups, "id", "left").select(
        "band", "number", "n", "id", F.coalesce("component_id", "id").alias("group")
    )
    ends = grouped.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    apart = stored(grouped.join(ends.filter("least < most"), "band", "left_semi"))
    slots = first.select(F.col("doc_id").alias("id"), "keys", "slots")
    wide = wide_signatures(texts.join(apart.select("id").distinct(), "id", "left_semi"), width)
    likely = likely_pairs(apart.join(slots, "id").join(wide, "id"), percent / 100)
    more = stored(likely.join(pairs, ["a", "b"], "left_anti"))
    groups = components(links.union(verified(more, texts, width, percent)))

    nodes = equal.join(groups, "id", "left").select("digest", F.coalesce("component_id", "id").alias("component_id"))
    return sketched.join(nodes, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_copies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_copies(table(spark, tables_dir, "documents"))
