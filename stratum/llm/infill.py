"""Fill-in-middle texts, assembled by a secondary sort.

Every document is cut into prefix, middle and suffix, and each part into pieces of so
many units.  Pieces are dealt out by document and sorted by their place in the output
(the DataFrame form of repartitionAndSortWithinPartitions), so that texts and digests
grow piece by piece.  To restore the sources, the marks are read back from the output
and its pieces sorted again where they lie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import by_stream, table

MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle"), "plain": ("plain",)}
# Where each part lies in the source.
PLACES = {"plain": 0, "prefix": 1, "middle": 2, "suffix": 3}
# Units in one piece.
CHUNK = 4096


def unit_places(text: str) -> np.ndarray:
    """Where each unit of a text starts, and its end.  A unit is a run of ASCII letters or one other character."""
    lower = np.frombuffer(text.encode("utf-32-le"), "<u4") | 32
    letters = (lower >= ord("a")) & (lower <= ord("z"))
    starts = ~letters
    starts[1:] |= ~letters[:-1]
    starts[:1] = True
    return np.append(np.flatnonzero(starts), len(text))


def cut(text: str, doc_id: object, seed: int, plain: int, spm: int) -> tuple[str, np.ndarray, dict[str, tuple[int, int]]]:
    """A document's form, its unit places, and the first and last unit of each part."""
    places = unit_places(text)
    n = len(places) - 1
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, two, for_plain, for_spm = (int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12))
    if not text or any(mark in text for mark in MARKS.values()) or for_plain % 100 >= 100 - plain:
        return "plain", places, {"plain": (0, n)}
    first, second = sorted((one % (n + 1), two % (n + 1)))
    parts = {"prefix": (0, first), "middle": (first, second), "suffix": (second, n)}
    return "spm" if for_spm % 100 < spm else "psm", places, parts


def _key(docs: DataFrame) -> str:
    return f"_deal long, _row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string"


def infill_pieces(docs: DataFrame, seed: int = 1, plain: int = 10, spm: int = 20) -> DataFrame:
    """The fill-in-middle text of every document in pieces: ``doc_id, n, form, position, piece``.

    A document's pieces lie in one partition, sorted by ``position``; joined in that order
    they are its output.  ``n`` is its number of units.  ``plain`` percent of the documents stay
    as they are, and so do empty texts and those that hold a mark; of the rest, ``spm`` percent
    start with the suffix.  Where a text is cut depends only on its id and the seed.

    Null texts are empty and give one empty piece; null ids all draw alike.  Repeated rows
    are documents of their own, told apart by ``_row``.  Other columns are left out.  An
    empty table gives an empty one.
    """

    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for deal, row, doc_id, text in rows:
            text = text or ""
            form, places, parts = cut(text, doc_id, seed, plain, spm)
            position = 0
            for part in ORDERS[form]:
                first, last = parts[part]
                mark = MARKS.get(part, "")
                for unit in range(first, max(last, first + 1), CHUNK):
                    piece = text[places[unit] : places[min(unit + CHUNK, last)]]
                    yield deal, row, doc_id, len(places) - 1, form, position, mark + piece
                    mark, position = "", position + 1

    # The text's digest deals out documents that share an id or have none.
    deal, row = F.xxhash64("doc_id", "text"), F.monotonically_increasing_id()
    made = by_stream(docs.select(deal, row, "doc_id", "text"), pieces, f"{_key(docs)}, position long, piece string")
    return made.repartition("_deal").sortWithinPartitions("_deal", "_row", "position")


def infill_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id, form, text``: one fill-in-middle text for each document of :func:`infill_pieces`."""

    def joined(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, _, doc_id, _, form), of in groupby(rows, lambda r: r[:5]):
            yield doc_id, form, "".join(r[6] for r in of)

    return by_stream(pieces, joined, f"doc_id {pieces.schema['doc_id'].dataType.simpleString()}, form string, text string")


def source_pieces(pieces: DataFrame) -> DataFrame:
    """The same pieces in the order of the source texts and without marks: ``part, position, piece``.

    Parts are told by the marks in the output.  Each document ends with an empty piece
    that carries the SHA-256 of its output in ``output_sha256``; ``part`` is 9 there.
    """

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, of in groupby(rows, lambda r: r[:5]):
            digest, part = hashlib.sha256(), "plain"
            for *_, position, piece in of:
                digest.update(piece.encode())
                if key[4] != "plain":
                    for name, mark in MARKS.items():
                        if piece.startswith(mark):
                            part, piece = name, piece[len(mark) :]
                            break
                yield *key, PLACES[part], position, piece, None
            yield *key, 9, 0, "", digest.hexdigest()

    schema = f"{_key(pieces)}, part int, position long, piece string, output_sha256 string"
    return by_stream(pieces, read, schema).sortWithinPartitions("_deal", "_row", "part", "position")


def infill_digests(pieces: DataFrame) -> DataFrame:
    """Sizes and digests of outputs and restored texts, a row for each document of :func:`infill_pieces`.

    ``prefix_chars`` and ``middle_chars`` are null for plain texts.  ``restored_sha256`` is that
    of the source text as rebuilt from the output alone.
    """

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, _, doc_id, n, form), of in groupby(rows, lambda r: r[:5]):
            digest, sizes, output = hashlib.sha256(), dict.fromkeys(PLACES.values(), 0), None
            for *_, part, _, piece, output in of:
                digest.update(piece.encode())
                if output is None:
                    sizes[part] += len(piece)
            prefix, middle = (None, None) if form == "plain" else (sizes[PLACES["prefix"]], sizes[PLACES["middle"]])
            yield doc_id, n, form, prefix, middle, output, digest.hexdigest()

    kind = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return by_stream(source_pieces(pieces), digests, schema)


def infill_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the fill-in-middle text of every document, and of the text restored from it."""
    return infill_digests(infill_pieces(table(spark, tables_dir, "documents")))
