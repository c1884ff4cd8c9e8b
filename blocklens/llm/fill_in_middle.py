"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut at two random borders between its units (words, or single other
characters).  The borders form a compressed set in the manner of Roaring bitmaps: each
64 KiB of text has a container that lists its borders, their runs or their bits, whichever
is smallest.  Running counts lead from the number of a border to its container, which
selects the place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.llm.encoding import text_groups
from blocklens.session import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER = 1 << 16

LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class Places:
    """A container that lists its places."""

    def __init__(self, places: np.ndarray) -> None:
        self.places = places.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.places[k])


class Runs:
    """A container of runs of consecutive places."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        self.starts, self.before = starts.astype(np.uint16), (np.cumsum(lengths) - lengths).astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


class Bits:
    """A container with one bit for every place."""

    def __init__(self, marks: np.ndarray) -> None:
        self.words = np.packbits(np.pad(marks, (0, -len(marks) % 64)), bitorder="little").view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, "right"))
        inside = k - (int(self.before[word - 1]) if word else 0)
        return word * 64 + int(np.flatnonzero(np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little"))[inside])


def container(marks: np.ndarray) -> Places | Runs | Bits:
    """The smallest container of the true places among at most 65536."""
    places = np.flatnonzero(marks)
    first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    sizes = {Places: 2 * len(places), Runs: 4 * len(first), Bits: CONTAINER // 8}
    kind = min(sizes, key=sizes.get)
    if kind is Places:
        return Places(places)
    return Bits(marks) if kind is Bits else Runs(places[first], np.diff(first, append=len(places)))


class Borders:
    """Where the units of a UTF-8 text end: runs of ASCII letters, or any other single character."""

    def __init__(self, data: bytes) -> None:
        raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.containers, counts = [], [0]
        for low in range(0, len(raw), CONTAINER):
            part = raw[low : low + CONTAINER + 1]
            letter, begins = LETTER[part], (part & 0xC0) != 0x80
            ends = begins[1:] & ~(letter[1:] & letter[:-1])
            if len(part) <= CONTAINER:
                ends = np.append(ends, True)
            self.containers.append(container(ends))
            counts.append(int(np.count_nonzero(ends)))
        self.before = np.cumsum(counts)

    def __len__(self) -> int:
        return int(self.before[-1])

    def after(self, units: int) -> int:
        """The offset at which so many units end."""
        if units == 0:
            return 0
        at = int(np.searchsorted(self.before, units - 1, "right")) - 1
        return at * CONTAINER + self.containers[at].select(units - 1 - int(self.before[at])) + 1


def _characters(data: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)) if data else 0


def rearranged(data: bytes, draws: tuple[int, int, int, int], changed: int, suffix_first: int) -> tuple:
    """Number of units, form, characters of prefix and middle, and the new text of one document."""
    borders = Borders(data)
    n = len(borders)
    if n == 0 or draws[2] % 100 >= changed or any(m.encode() in data for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, data
    a, b = (borders.after(k) for k in sorted(d % (n + 1) for d in draws[:2]))
    start, middle, end = data[:a], data[a:b], data[b:]
    front = [PREFIX.encode(), start, SUFFIX.encode(), end]
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    front = front[2:] + front[:2] if form == "spm" else front
    return n, form, _characters(start), _characters(middle), b"".join([*front, MIDDLE.encode(), middle])


def fill_in_middle(docs: DataFrame, seed: int = 1, changed: int = 90, suffix_first: int = 20) -> DataFrame:
    """Move the middle of documents to their end, behind markers.

    ``changed`` percent of the documents are rearranged, of these ``suffix_first`` percent
    with the suffix before the prefix; both, and the cuts, depend on ``seed`` and doc_id
    alone.  A text that is empty or holds a marker stays ``plain``.  A null text counts as
    an empty one, a null id as an id without digits; repeated rows are treated alike.
    Columns: doc_id, n (units), form (plain, psm or spm), prefix_chars, middle_chars, text.
    """

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for texts in text_groups(batch.column(1)):
                ids = batch.column(0).slice(low, len(texts))
                rows = []
                for doc_id, text in zip(ids.to_pylist(), texts):
                    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                    draws = tuple(int.from_bytes(drawn[i : i + 4], "big") for i in (0, 4, 8, 12))
                    rows.append(rearranged((text or "").encode(), draws, changed, suffix_first))
                n, form, prefix, middle, out = zip(*rows)
                columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(out, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])
                low += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(change, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, text string")


def restored(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text)


def document_middles(spark: SparkSession, location: str) -> DataFrame:
    """Rearrange the documents table; digests stand for the new texts and for those restored from them."""
    out = fill_in_middle(spark.read.parquet(table_path(location, "documents")))
    digests = [F.sha2(c, 256).alias(name) for c, name in ((F.col("text"), "output_sha256"), (restored(F.col("text"), F.col("form")), "restored_sha256"))]
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
