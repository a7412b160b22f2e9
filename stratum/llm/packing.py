"""Pack token ids into training sequences by first-fit decreasing.

Documents are dealt out at random.  Each task packs them in groups of some thousand: whole
sequences are cut off long documents, and what remains goes, longest first, into the
first sequence with room, found by a tournament tree of free places.  Sequences that stay
too empty are joined and cut anew.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import by_stream, table

LENGTH = 2048
# Documents packed together; what remains of them fills 32 MB at most.
GROUP = 4096
# A sequence may stay so many places short.
PADDING = 64
# Words whose ids a task remembers.
WORDS = 1_000_000
# Documents encoded together.
BATCH = 64
# A comma or full stop that is part of a longer run of marks.
MARK_RUN = re.compile(r"(?:[^\w\s]|_)[.,] ")


class WordIds:
    """Token ids of texts, made once for each word, for tokenizers that split at blanks and marks and ignore case."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer)
        vocabulary = self.library.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.ids: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        # Words of letters are encoded in one go, and told apart by the tokens that end a word.
        plain = [w for w in words if w.isalpha()]
        joined = self.library.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids
        ends = np.flatnonzero(self.ends_word[joined]) + 1
        if len(ends) == len(plain):
            data = np.array(joined, "<u4").tobytes()
            places = [0, *(4 * ends).tolist()]
            self.ids.update((w, data[places[i] : places[i + 1]]) for i, w in enumerate(plain))
            words = words.difference(plain)
        others = list(words)
        for word, found in zip(others, self.library.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.ids[word] = np.array(found.ids, "<u4").tobytes()

    @staticmethod
    def _words(text: str) -> list[str]:
        if "<|" not in text:  # else it may hold special tokens, whose case counts
            text = text.encode().lower().decode()
        text = text.replace("\n", " ")
        if not MARK_RUN.search(text):
            text = text.replace(", ", " , ").replace(". ", " . ")
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, without begin and end."""
        if len(self.ids) > WORDS:
            self.ids.clear()
        words = [self._words(text) for text in texts]
        here = set().union(*words)  # few beside all words met so far, so quick to look up again
        if new := here.difference(self.ids):
            self._learn(new)
        found = {word: self.ids[word] for word in here}
        return [b"".join(map(found.__getitem__, of)) for of in words]


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """Kept while the worker process lives, so that its later tasks know the words of earlier ones."""
    return WordIds(tokenizer)


def first_fit(sizes: list[int], room: int) -> list[int]:
    """For each size in turn, the first bin that still has room for it.

    A tournament tree holds the most room of any bin below each node, so the search takes
    as many steps as the tree has levels.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    most = [room] * (2 * leaves)
    bins = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if most[node] < size:
                node += 1
        bins.append(node - leaves)
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
    return bins


def pack_group(pieces: list[tuple], length: int, padding: int) -> Iterator[list[tuple]]:
    """The sequences that pieces ``(document, start, ids)`` make, each with its pieces in order.

    Sequences that first-fit decreasing leaves more than ``padding`` short are joined and cut at
    full length; the last rest is cut at powers of two, where no padding is needed.
    """
    pieces = sorted(pieces, key=lambda p: -len(p[2]))
    sequences = defaultdict(list)
    for piece, number in zip(pieces, first_fit([len(p[2]) for p in pieces], length), strict=True):
        sequences[number].append(piece)
    loose = []
    for sequence in sequences.values():
        size = sum(len(p[2]) for p in sequence)
        if length - size > padding and size & (size - 1):
            loose.extend(sequence)
        else:
            yield sequence
    rest = sum(len(p[2]) for p in loose)
    loose.reverse()
    while rest:
        room = length if rest >= length else 1 << rest.bit_length() - 1
        rest -= room
        sequence = []
        while room:
            document, start, ids = loose.pop()
            sequence.append((document, start, ids[:room]))
            if len(ids) > room:
                loose.append((document, start + room, ids[room:]))
            room -= len(sequence[-1][2])
        yield sequence


def pack_documents(docs: DataFrame, tokenizer_file: str, end: int = 1, length: int = LENGTH, padding: int = PADDING) -> DataFrame:
    """Training sequences of at most ``length`` tokens, one row for each piece of a document in them.

    Columns: ``doc_id, start`` (the document's ids before the piece), ``length, ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens`` (with the ``end`` id that closes each document),
    ``sequence_id`` and ``offset`` in the sequence, without gaps.  ``length`` must be a power of two.

    Null and empty texts are one end id.  Repeated rows are packed as documents of their own,
    and other columns are left out.  An empty table gives an empty one.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file of fixed size
    last = np.array([end], "<u4").tobytes()

    def packed(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = word_ids(shared.value)
        numbers = count(TaskContext.get().partitionId() << 40)

        def placed(sequence: list[tuple]) -> Iterator[tuple]:
            number, offset = next(numbers), 0
            for (doc_id, tokens), start, ids in sequence:
                yield doc_id, start, len(ids), ids.tobytes(), tokens, number, offset
                offset += len(ids)

        rests = []
        while batch := list(islice(rows, BATCH)):
            for (doc_id, _), ids in zip(batch, encoder.encode([text or "" for _, text in batch]), strict=True):
                ids = np.frombuffer(ids + last, "<u4")
                whole = len(ids) - len(ids) % length
                for start in range(0, whole, length):
                    yield from placed([((doc_id, len(ids)), start, ids[start : start + length])])
                if whole < len(ids):
                    rests.append(((doc_id, len(ids)), whole, ids[whole:].copy()))
            if len(rests) >= GROUP:
                for sequence in pack_group(rests, length, padding):
                    yield from placed(sequence)
                rests = []
        for sequence in pack_group(rests, length, padding):
            yield from placed(sequence)

    deal = F.xxhash64("doc_id", "text")
    dealt = docs.select("doc_id", "text").repartition(deal).sortWithinPartitions(deal, "doc_id")
    schema = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return by_stream(dealt, packed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def packing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(table(spark, tables_dir, "documents"), tokenizer)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
