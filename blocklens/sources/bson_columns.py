"""BSON documents from and to Arrow columns, a whole batch at a time.

Encoding joins the bytes of all elements column by column.  Decoding walks through all
documents of a batch at once, field by field in the order of a schema; documents that do not
follow it are named to the caller, who decodes them one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class BsonError(ValueError):
    """Raised for bytes that are not a well-formed BSON document, and for values that have no BSON form."""


# ---- encoding -------------------------------------------------------------

def _binary(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())


def _cut(data, offsets: np.ndarray) -> pa.Array:
    """The binary values that lie in ``data`` one after the other, between ``offsets``."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)])


def _packed(numbers: np.ndarray) -> pa.Array:
    """The little-endian bytes of each number."""
    return _cut(np.ascontiguousarray(numbers), np.arange(len(numbers) + 1) * numbers.itemsize)


def _joined(parts: list) -> pa.Array:
    return pc.binary_join_element_wise(*parts, _binary(b""))


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])


def _sized(extra: int, parts: list) -> list:
    """The parts of each row after a count of their bytes and ``extra`` more."""
    body = _joined(parts)
    return [_packed((pc.binary_length(body).to_numpy(zero_copy_only=False) + extra).astype("<i4")), body]


def _terminated(names: pa.Array) -> pa.Array:
    names = names.cast(pa.large_binary())
    if pc.any(pc.match_substring(names, b"\x00")).as_py():
        raise BsonError("field names cannot contain NUL")
    return _joined([names, _binary(b"\x00")])


def _members(column: pa.Array) -> list:
    """The parts of an embedded document for each row of an array or map column."""
    sizes = pc.fill_null(pc.list_value_length(column.cast(pa.list_(column.type.value_type)) if pa.types.is_fixed_size_list(column.type) else column), 0)
    offsets = _offsets(sizes.to_numpy(zero_copy_only=False))
    values = column.flatten()
    if pa.types.is_map(column.type):
        keys, values = values.flatten()
    else:
        keys = pa.array(np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets))).cast(pa.string())
    elements = _joined(_element(_terminated(keys), values))
    ends = _offsets(pc.binary_length(elements).to_numpy(zero_copy_only=False))
    return _sized(5, [_cut(elements.buffers()[2] or b"", ends[offsets])]) + [_binary(b"\x00")]


def _value(column: pa.Array) -> tuple[int, list]:
    """BSON type and parts of the values of a column; what stands for nulls is of no use."""
    kind = column.type
    if pa.types.is_struct(kind):
        return 0x03, _fields([f.name for f in kind], column.flatten(), len(column))
    if pa.types.is_map(kind):
        return 0x03, _members(column)
    if pa.types.is_list(kind) or pa.types.is_large_list(kind):
        return 0x04, _members(column)
    if pa.types.is_string(kind) or pa.types.is_large_string(kind):
        return 0x02, [*_sized(1, [pc.fill_null(column.cast(pa.large_binary()), b"")]), _binary(b"\x00")]
    if pa.types.is_binary(kind) or pa.types.is_large_binary(kind):
        size, data = _sized(0, [pc.fill_null(column.cast(pa.large_binary()), b"")])
        return 0x05, [size, _binary(b"\x00"), data]
    if pa.types.is_boolean(kind):
        return 0x08, [_packed(pc.fill_null(column, False).cast(pa.uint8()).to_numpy())]
    if pa.types.is_timestamp(kind):
        micros = pc.fill_null(column.cast(pa.timestamp("us", kind.tz)).cast(pa.int64()), 0).to_numpy()
        return 0x09, [_packed((micros // 1000).astype("<i8"))]
    if pa.types.is_int64(kind):
        return 0x12, [_packed(pc.fill_null(column, 0).to_numpy().astype("<i8"))]
    if pa.types.is_signed_integer(kind):
        return 0x10, [_packed(pc.fill_null(column, 0).to_numpy().astype("<i4"))]
    if pa.types.is_floating(kind):
        return 0x01, [_packed(pc.fill_null(column, 0.0).to_numpy().astype("<f8"))]
    if pa.types.is_null(kind):
        return 0x0A, []
    raise BsonError(f"cannot encode {kind}")


def _element(names: pa.Array | pa.Scalar, column: pa.Array) -> list:
    """The parts of one element per row: type, name and value."""
    code, value = _value(column)
    code = _binary(bytes([code]))
    if column.null_count and value:
        nulls = column.is_null()
        code, value = pc.if_else(nulls, _binary(b"\x0a"), code), [pc.if_else(nulls, _binary(b""), _joined(value))]
    return [code, names, *value]


def _fields(names: list[str], columns: list[pa.Array], rows: int) -> list:
    """The parts of one document per row."""
    parts = [_cut(b"", np.zeros(rows + 1))]
    for name, column in zip(names, columns):
        parts += _element(_terminated(pa.array([name]))[0], column)
    return _sized(5, parts) + [_binary(b"\x00")]


def encode_batch(batch: pa.RecordBatch) -> pa.Array:
    """One BSON document per row of a batch."""
    return _joined(_fields(batch.schema.names, batch.columns, batch.num_rows))


# ---- decoding -------------------------------------------------------------

class _Bytes:
    """The bytes of a batch, with the numbers that begin at each of them."""

    def __init__(self, data: np.ndarray, spare: int):
        self.u1 = np.concatenate([data, np.zeros(spare + 16, np.uint8)])
        self.i4, self.i8, self.f8, self.u8 = (np.ndarray(len(data) + spare, t, self.u1, 0, (1,)) for t in ("<i4", "<i8", "<f8", "<u8"))

    def named(self, at: np.ndarray, name: bytes) -> np.ndarray:
        """Where ``name`` stands, with the zero byte that ends it."""
        found = np.ones(len(at), bool)
        for i in range(0, len(name), 8):
            word = name[i : i + 8]
            found &= self.u8[at + i] & np.uint64((1 << 8 * len(word)) - 1) == np.uint64(int.from_bytes(word, "little"))
        return found


_NULL_TYPES = np.isin(np.arange(256), (0x00, 0x06, 0x0A, 0x7F, 0xFF))


def _read_embedded(data: _Bytes, at: np.ndarray, end: np.ndarray, given: np.ndarray, odd: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the elements of embedded documents begin and end, and where what follows these begins."""
    after = at + np.where(given, data.i4[at], 0)
    broken = given & ((after < at + 5) | (after > end))
    after = np.where(broken, at, after)
    broken |= given & (data.u1[after - 1] != 0)
    odd |= broken
    given = given & ~broken
    return np.where(given, at + 4, at), np.where(given, after - 1, at), np.where(given, after, at)


def _read_numbers(data: _Bytes, at: np.ndarray, end: np.ndarray, kind: pa.DataType) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Arrays of nothing but 8-byte numbers of the type ``kind``: which rows hold such, and the row and value of each number."""
    code, numbers = (0x12, data.i8) if pa.types.is_int64(kind) else (0x01, data.f8)
    longest = int((end - at).max(initial=0)) // 11 + 1
    digits = np.searchsorted(10 ** np.arange(1, 9), np.arange(longest), side="right") + 1
    starts = _offsets(10 + digits)
    sizes = np.searchsorted(starts, end - at)
    plain = starts[sizes] == end - at
    sizes = np.where(plain, sizes, 0)
    owner, index = np.repeat(np.arange(len(at)), sizes), np.arange(sizes.sum()) - np.repeat(_offsets(sizes)[:-1], sizes)
    place, width = at[owner] + starts[index], digits[index]
    right = (data.u1[place] == code) & (data.u1[place + width + 1] == 0)
    for i in range(int(width.max(initial=0))):
        right &= (width <= i) | (data.u1[place + width - i] == index // 10**i % 10 + ord("0"))
    plain[owner[~right]] = False
    return plain, owner[plain[owner]], numbers[place + width + 2][plain[owner]]


def _read_list(data: _Bytes, at: np.ndarray, end: np.ndarray, given: np.ndarray, kind: pa.DataType, odd: np.ndarray) -> pa.Array:
    """Arrays whose elements lie between ``at`` and ``end``.

    Those not read as plain numbers go element by element: the first of all rows, then the second, and so on.
    """
    at, rows, owners, pieces, i = at.copy(), np.flatnonzero(at < end), [], [], 0
    if pa.types.is_int64(kind.value_type) or pa.types.is_float64(kind.value_type):
        plain, owner, numbers = _read_numbers(data, at, end, kind.value_type)
        rows, owners, pieces = rows[~plain[rows]], [owner], [pa.array(numbers, kind.value_type, from_pandas=False)]
    while len(rows):
        name, begin, stop = b"%d\x00" % i, at[rows], end[rows]
        code = data.u1[begin]
        strange = ~data.named(begin + 1, name) | (code == 0)
        if pa.types.is_integer(kind.value_type):
            strange |= code == 0x01
        values, after = _read_values(data, np.minimum(begin + 1 + len(name), stop), stop, np.where(strange, 0, code), kind.value_type, strange)
        odd[rows] |= strange
        at[rows] = np.where(strange, stop, after)
        owners.append(rows)
        pieces.append(values)
        rows, i = rows[at[rows] < stop], i + 1
    owner = np.concatenate([np.zeros(0, np.int64), *owners])
    values = pa.concat_arrays(pieces) if pieces else pa.array([], kind.value_type)
    if len(pieces) > 1:
        values = values.take(pa.array(np.argsort(owner, kind="stable")))
    offsets = _offsets(np.bincount(owner, minlength=len(at))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values, type=kind, mask=pa.array(~given))


def _read_values(data: _Bytes, at: np.ndarray, end: np.ndarray, code: np.ndarray, kind: pa.DataType, odd: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The values at ``at``, of the BSON types ``code``, as a column, and where they end.

    ``odd`` gets the rows that are malformed or hold a value of another type.
    """
    if pa.types.is_struct(kind) or pa.types.is_list(kind):
        given = code == (0x03 if pa.types.is_struct(kind) else 0x04)
        begin, stop, after = _read_embedded(data, at, end, given, odd)
        if pa.types.is_list(kind):
            column = _read_list(data, begin, stop, given, kind, odd)
        else:
            columns = _read_fields(data, begin, stop, list(kind), odd)
            column = pa.StructArray.from_arrays(columns, fields=list(kind), mask=pa.array(~given))
    elif pa.types.is_string(kind):
        given = code == 0x02
        size = np.where(given, data.i4[at], 0).astype(np.int64)
        broken = given & ((size < 1) | (at + 4 + size > end))
        size = np.where(broken, 0, size)
        odd |= broken | given & (data.u1[at + 3 + size] != 0)
        whole = given & ~broken
        after = np.where(whole, at + 4 + size, at)
        # Every second value is what lies between two strings.
        bounds = np.stack([np.where(whole, at + 4, at), np.where(whole, after - 1, at)], axis=1).ravel()
        texts = _cut(data.u1, bounds).take(pa.array(np.arange(0, len(bounds), 2))) if len(bounds) else pa.array([], pa.large_binary())
        column = pc.if_else(pa.array(given), texts.cast(pa.large_string()).cast(kind), pa.scalar(None, kind))
    else:
        whole, small, real = code == 0x12, code == 0x10, code == 0x01
        size = np.where(small, 4, 8)
        if pa.types.is_integer(kind):
            given, numbers = whole | small, np.where(small, data.i4[at], data.i8[at])
            if real.any():
                reals = np.where(real, data.f8[at], 0)
                fits = real & (np.abs(reals) < 9.2e18) & (reals == np.floor(reals))
                numbers, given = np.where(fits, np.where(fits, reals, 0).astype(np.int64), numbers), given | fits
        elif pa.types.is_float64(kind):
            given, numbers = whole | small | real, data.f8[at]
            if (whole | small).any():
                numbers = np.where(whole, data.i8[at], np.where(small, data.i4[at], numbers))
        elif pa.types.is_timestamp(kind):
            given, real = code == 0x09, False
            numbers = np.where(given, data.i8[at], 0)
            odd |= np.abs(numbers) > 9 * 10**12  # far beyond the years that a timestamp may have
            numbers = np.where(np.abs(numbers) > 9 * 10**12, 0, numbers) * 1000
        elif pa.types.is_boolean(kind):
            given, real, size = code == 0x08, False, np.ones(len(at), np.int64)
            odd |= given & (data.u1[at] > 1)
            numbers = data.u1[at] == 1
        else:
            given, real, numbers = np.zeros(len(at), bool), False, np.zeros(len(at), np.int64)
        after = at + np.where(given | real, size, 0)
        column = pa.array(numbers, mask=~given, from_pandas=False).cast(kind)
        given = given | real
    odd |= ~(given | _NULL_TYPES[code]) | (after > end)
    return column, np.minimum(after, end)


def _read_fields(data: _Bytes, at: np.ndarray, end: np.ndarray, fields: list[pa.Field], odd: np.ndarray) -> list[pa.Array]:
    """The fields of documents whose elements lie between ``at`` and ``end``; missing ones are null."""
    columns = []
    for field in fields:
        name = field.name.encode() + b"\x00"
        found = (at < end) & data.named(at + 1, name)
        odd |= found & (data.u1[at] == 0)
        column, at = _read_values(data, np.where(found, np.minimum(at + 1 + len(name), end), at), end, np.where(found, data.u1[at], 0), field.type, odd)
        columns.append(column)
    odd |= at != end
    return columns


def decode_batch(documents: pa.Array, fields: list[pa.Field]) -> tuple[list[pa.Array], np.ndarray]:
    """The fields of whole documents as columns, and which rows of these do not count.

    These are malformed documents and those with other fields, another order of fields or
    values of other types.
    """
    documents = documents.cast(pa.large_binary())
    offsets = np.frombuffer(documents.buffers()[1], np.int64)[documents.offset : documents.offset + len(documents) + 1]
    begin, after = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    held = np.frombuffer(documents.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    data = _Bytes(held, 16 + max((len(str(f)) for f in fields), default=0))
    odd = (after < begin + 5) | (data.i4[begin] != after - begin) | (data.u1[after - 1] != 0) | documents.is_null().to_numpy(zero_copy_only=False)
    try:
        return _read_fields(data, np.where(odd, begin, begin + 4), np.where(odd, begin, after - 1), fields, odd), odd
    except pa.ArrowInvalid:  # a string that is not UTF-8, or an integer too large for its column
        return [pa.nulls(len(documents), f.type) for f in fields], np.ones(len(documents), bool)
