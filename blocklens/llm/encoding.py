"""Fast exact encoding with tokenizer files of the ``tokenizers`` library.

Most texts repeat the same words.  Where a tokenizer treats the pieces between
spaces independently, a worker encodes each distinct piece once, keeps its ids and
joins them.
Texts outside the characters for which this is known to hold, texts with special
strings, and all texts of other tokenizers go to the library whole.
"""

from __future__ import annotations

import json
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_PIECES = 600_000  # counts; a worker keeps a sixth of that with ids, as it holds them long after its task

# Latin letters, digits, ASCII and general punctuation; of the white space only
# blank and line feed.  NFC leaves them alone and their classes are old and stable.
_OTHER = re.compile("[^\n\x20-\x7e\xa1-įı-ɏ‐-‧]")
_LONE_SPACE = re.compile(" (?! |\n|$)")


def _kind(spec: dict) -> str | None:
    """'kept' if a blank belongs to the word after it, 'dropped' if white space vanishes, else None."""
    split = spec.get("pre_tokenizer") or {}
    steps = split.get("pretokenizers") or [split]
    normal = spec.get("normalizer")
    if spec.get("post_processor") or spec.get("truncation") or spec.get("padding") or spec["model"].get("type") != "BPE":
        return None
    if normal is None and len(steps) == 1 and steps[0].get("type") == "ByteLevel" and steps[0].get("use_regex") and not steps[0].get("add_prefix_space"):
        return "kept"
    lowered = [s.get("type") for s in (normal or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
    words = steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert") and r"[^\s" in steps[0]["pattern"].get("Regex", "")
    return "dropped" if lowered and words else None


def _byte_symbols() -> dict[int, str]:
    """The printable stand-in of every byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in order for
    the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(others)}


BYTE_SYMBOLS = _byte_symbols()


def _as_symbols(text: str) -> str:
    """A text in the alphabet of byte-level vocabularies."""
    return text if text.isascii() and text.isalpha() else text.encode().decode("latin-1").translate(BYTE_SYMBOLS)


class Encoder:
    """Token ids of texts, as the library gives them without added special tokens.

    ``spec`` is the text of a tokenizer file.  Ids are returned as bytes:
    little-endian unsigned 32-bit integers.  With ``lengths`` only their number is
    kept and returned.  ``frequent`` holds known pieces that are never forgotten.
    """

    def __init__(self, spec: str, frequent: dict | None = None, lengths: bool = False) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(spec)
        self.kind = _kind(parsed)
        self.special = [t["content"] for t in parsed.get("added_tokens", [])]
        self.lengths = lengths
        self.most = MAX_PIECES if lengths else MAX_PIECES // 6
        self.frequent = frequent or {}
        self.pieces = dict(self.frequent)
        self.words: dict = {}
        self.join = sum if lengths else b"".join

    def _whole(self, text: str) -> bytes | int:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return len(ids) if self.lengths else np.array(ids, "<u4").tobytes()

    def _known(self, text: str) -> bool:
        """Whether a text falls into independent pieces; otherwise only the library can tell."""
        return self.kind is not None and not _OTHER.search(text) and not any(s in text for s in self.special)

    def _split(self, text: str) -> list[str] | None:
        """The independent pieces of a text in which blanks belong to words."""
        if not self._known(text):
            return None
        if "  " in text or " \n" in text or text.endswith(" "):
            parts = _LONE_SPACE.split(text)
        else:
            parts = text.split(" ")
        parts[0] = "\0" + parts[0]
        return parts

    def _learn(self, pieces: list[str]) -> None:
        """Store the ids of new pieces, put together from those of the words in them."""
        lead = "\u0120" if self.kind == "kept" else ""
        if len(self.words) > self.most:
            self.words = {}
        words, tokenize = self.words, self.tokenizer.model.tokenize
        for piece in pieces:
            if piece.isalpha():
                parts = [lead + _as_symbols(piece)]
            elif piece[:-1].isalpha():
                parts = [lead + _as_symbols(piece[:-1]), _as_symbols(piece[-1])]
            else:
                plain = piece[1:] if piece[:1] == "\0" else " " + piece if lead else piece
                parts = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]
            found = []
            for word in parts:
                value = words.get(word)
                if value is None:
                    ids = [t.id for t in tokenize(word)]
                    value = words[word] = len(ids) if self.lengths else struct.pack(f"<{len(ids)}I", *ids)
                found.append(value)
            self.pieces[piece] = found[0] if len(found) == 1 else self.join(found)

    def encode(self, texts: list[str | None]) -> list:
        """Ids (or their number) of each text; a null counts as an empty text."""
        if self.kind == "dropped" and not self.lengths:
            return self._encode_words(texts)
        split = [self._split(t) if t else [] for t in texts]
        if len(self.pieces) > self.most:
            self.pieces = dict(self.frequent)
        found = [p and list(map(self.pieces.get, p)) for p in split]
        gaps = [i for i, values in enumerate(found) if values and None in values]
        if gaps:
            self._learn(list({p for i in gaps for p, v in zip(split[i], found[i]) if v is None}))
            for i in gaps:
                found[i] = list(map(self.pieces.__getitem__, split[i]))
        return [self._whole(t) if v is None else self.join(v) for t, v in zip(texts, found)]

    def _encode_words(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text where white space vanishes: looked up once per distinct word, then gathered."""
        whole = {i: self._whole(t) for i, t in enumerate(texts) if t and not self._known(t)}
        lists = pc.ascii_split_whitespace(pa.array(["" if i in whole or not t else t.lower() for i, t in enumerate(texts)], pa.large_string()))
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.pieces) > self.most:
            self.pieces = dict(self.frequent)
        self.pieces[""] = b""  # white space at an end of a text
        self._learn([w for w in words if w not in self.pieces])
        found = [self.pieces[w] for w in words]
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        code = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[code])])
        moved = np.repeat((np.cumsum(sizes) - sizes)[code] - ends[:-1], sizes[code])
        out = ids[moved + np.arange(len(moved))].tobytes()
        cuts = (ends[lists.offsets.to_numpy()] * 4).tolist()
        return [whole[i] if i in whole else out[a:b] for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def frequent_lengths(spec: str) -> dict[str, int]:
    """Token counts of the whole words in a tokenizer's vocabulary.

    A vocabulary is learnt by merging the most frequent strings, so its whole words
    are the frequent ones of ordinary text.  The table has at most one entry per
    vocabulary entry, whatever the corpus.
    """
    encoder = Encoder(spec, lengths=True)
    if encoder.kind is None:
        return {}
    names = encoder.tokenizer.get_vocab(with_added_tokens=False)
    words = (n[1:] for n in names if n[0] == "\u0120") if encoder.kind == "kept" else (n[:-4] for n in names if n.endswith("</w>"))
    encoder._learn(sorted({w for w in words if w.isascii() and w.isalpha()}))
    return encoder.pieces


def text_groups(column: pa.Array, limit: int = 4_000_000):
    """The texts of a column as lists of about ``limit`` characters, so that a task holds few at once."""
    group, size = [], 0
    for value in column:
        text = value.as_py()
        group.append(text)
        size += len(text or "")
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group
