"""Words, n-gram hashes and packed arrays shared by the text operators.

A word is a run of characters other than ASCII space, tab, line feed, vertical
tab, form feed and carriage return.  Texts are handled as UTF-8 bytes inside
tasks: splitting bytes on white space gives exactly those words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

WORD_BREAKS = r"[\x20\x09-\x0D]+"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes (none for null)."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash per window of n consecutive words; none when there are fewer words."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:size].copy()
    for k in range(1, n):
        out *= _STEP
        out += hashes[k:k + size]
    return mix(out)


def to_bytes(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each 64-bit value, one after the other."""
    return np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def from_bytes(data: bytes, width: int) -> np.ndarray:
    """The 64-bit values that ``to_bytes`` wrote."""
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


PACKED = "part int, owners binary, counts binary, items binary"


def pack(part: np.ndarray, owner: np.ndarray, items: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``PACKED``: the items of each part, listed by owner.

    Shuffling a few large rows instead of one row per item keeps a shuffle of
    all windows of a corpus at ``width`` bytes a window.  Items of one owner
    must stand together; each keeps its place.
    """
    if not len(part):
        return
    order = np.argsort(part.astype(np.uint16) if part.max() < 65536 else part, kind="stable")
    part, owner, items = part[order], owner[order], items[order]
    cuts = np.flatnonzero(np.diff(part)) + 1
    rows: list[list] = [[], [], [], []]
    for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(part)], strict=True):
        own = owner[start:end]
        first = np.r_[0, np.flatnonzero(own[1:] != own[:-1]) + 1]
        rows[0].append(int(part[start]))
        rows[1].append(own[first].astype("<i8").tobytes())
        rows[2].append(np.diff(np.r_[first, end - start]).astype("<u4").tobytes())
        rows[3].append(to_bytes(items[start:end], width))
    yield pa.RecordBatch.from_arrays(
        [pa.array(rows[0], pa.int32()), *(pa.array(x, pa.binary()) for x in rows[1:])],
        ["part", "owners", "counts", "items"])


def unpack(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and item of every entry in rows of ``PACKED``."""
    owners = [np.frombuffer(x.as_py(), "<i8") for x in table["owners"]]
    counts = [np.frombuffer(x.as_py(), "<u4") for x in table["counts"]]
    items = [from_bytes(x.as_py(), width) for x in table["items"]]
    if not owners:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.repeat(np.concatenate(owners), np.concatenate(counts)), np.concatenate(items)


def groups(owner: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Owner, start and end of each run of equal owners."""
    if len(owner):
        cuts = np.flatnonzero(owner[1:] != owner[:-1]) + 1
        yield from zip(owner[np.r_[0, cuts]].tolist(), np.r_[0, cuts].tolist(),
                       np.r_[cuts, len(owner)].tolist(), strict=True)
