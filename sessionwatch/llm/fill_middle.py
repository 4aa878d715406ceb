"""Fill-in-the-middle training texts: prefix and suffix first, then the middle.

Texts are handled in runs of many rows.  The cuts give every segment its way from
input to output; as differences at the segments' first bytes they are summed up to
one shift for each byte, and a single scatter writes all outputs of a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_hash import text_runs
from .common import prepare_python

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3


def shifted(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Each of ``size`` places plus the shift of the segment that holds it.

    ``starts`` rise; where several segments share one, all but the last are empty.
    """
    places = np.zeros(size + 1, np.int64)
    np.add.at(places, starts, np.diff(shifts, prepend=0))
    places[1:] += 1
    return np.cumsum(places, out=places)[:size]


def token_starts(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """First bytes of the tokens, which are runs of ASCII letters and single other characters."""
    lower = data | 32
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    start = (data & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    start[borders[:-1][np.diff(borders) > 0]] = True
    return np.flatnonzero(start)


def _strings(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(data))


def rearrange(data: np.ndarray, borders: np.ndarray, low: np.ndarray, high: np.ndarray,
              plain: np.ndarray, suffix_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Outputs of a run and their borders; each middle reaches from byte ``low`` to ``high``."""
    start, end = borders[:-1], borders[1:]
    ends = np.cumsum(end - start + np.where(plain, 0, 3 * MARK))
    new = np.append(0, ends)
    prefix, suffix = low - start, end - high
    at_prefix = new[:-1] + np.where(suffix_first, suffix + MARK, 0)
    at_suffix = new[:-1] + np.where(suffix_first, 0, prefix + MARK)
    at_middle = new[:-1] + prefix + suffix + 2 * MARK
    ways = np.stack([at_prefix + MARK - start, at_middle + MARK - low, at_suffix + MARK - high], axis=1)
    ways[plain] = (new[:-1] - start)[plain, None]
    out = np.empty(new[-1], np.uint8)
    out[shifted(np.stack([start, low, high], axis=1).ravel(), ways.ravel(), len(data))] = data
    for at, mark in ((at_prefix, PREFIX), (at_suffix, SUFFIX), (at_middle, MIDDLE)):
        out[at[~plain, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
    return out, new


def put_back(data: np.ndarray, borders: np.ndarray, plain: np.ndarray,
             suffix_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that outputs were made from, and their borders, by a single gather."""
    start, end = borders[:-1], borders[1:]
    marks = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2])
                           & np.isin(data[1:-1], [m[1] for m in (PREFIX, SUFFIX, MIDDLE)]))
    row = np.searchsorted(borders, marks, "right") - 1
    marks = marks[~plain[row] & (marks + MARK <= end[row])].reshape(-1, 3)
    first, second, middle = (np.copy(start) for _ in range(3))
    first[~plain], second[~plain], middle[~plain] = marks.T
    sizes = np.stack([second - first, middle - second, end - middle], axis=1) - MARK
    prefix, suffix = np.where(suffix_first, sizes[:, 1], sizes[:, 0]), np.where(suffix_first, sizes[:, 0], sizes[:, 1])
    new = np.append(0, np.cumsum(end - start - np.where(plain, 0, 3 * MARK)))
    at_middle = new[:-1] + prefix
    at_suffix = new[1:] - suffix
    ways = np.stack([np.where(suffix_first, second, first) + MARK - new[:-1], middle + MARK - at_middle,
                     np.where(suffix_first, first, second) + MARK - at_suffix], axis=1)
    ways[plain] = (start - new[:-1])[plain, None]
    at_middle[plain] = at_suffix[plain] = new[:-1][plain]
    return data[shifted(np.stack([new[:-1], at_middle, at_suffix], axis=1).ravel(), ways.ravel(), new[-1])], new


def _appended(rows: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*rows.columns, *columns.values()], names=[*rows.schema.names, *columns])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, borders in text_runs(batch):
            rows = batch.slice(row, end - row)
            one, two = (rows.column(x).to_numpy() for x in ("one", "two"))
            tokens = token_starts(data, borders)
            first = np.searchsorted(tokens, borders)
            count = np.diff(first)
            cuts = np.append(tokens, len(data))
            low = cuts[first[:-1] + np.minimum(one % (count + 1), two % (count + 1))]
            high = cuts[first[:-1] + np.maximum(one % (count + 1), two % (count + 1))]
            form = rows.column("form").to_numpy(zero_copy_only=False)
            plain = form == "plain"
            out, new = rearrange(data, borders, low, high, plain, form == "spm")
            chars = np.flatnonzero((data & 0xC0) != 0x80)
            at_start, at_low, at_high = (np.searchsorted(chars, x) for x in (borders[:-1], low, high))
            yield _appended(rows.select(["doc_id", "form"]), {
                "n": pa.array(count), "prefix_chars": pa.array(at_low - at_start, mask=plain),
                "middle_chars": pa.array(at_high - at_low, mask=plain), "output": _strings(out, new)})


def fill_in_middle(docs: DataFrame, seed: int = 1, changed: int = 90, suffix_first: int = 20) -> DataFrame:
    """Cut whole texts in three and put the middle last, behind marks.

    Tokens are runs of ASCII letters and single other characters.  A hash of
    ``seed`` and doc_id picks both cuts between tokens, and the form: of 100
    texts, ``changed`` are rearranged, of 100 of those ``suffix_first`` as
    ``spm`` (suffix, prefix, middle) and the others as ``psm``.  Texts that are
    null, empty or hold a mark themselves stay ``plain``.

    Returns doc_id, form, n (tokens), prefix_chars and middle_chars (null if
    plain) and output.  Repeated rows give equal outputs, a null doc_id hashes
    as an empty one, and other columns are left out.
    """
    prepare_python(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    one, two, three, four = (F.conv(F.substring(digest, i, 8), 16, 10).cast("long") for i in (1, 9, 17, 25))
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX.decode()))
    for mark in (SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(mark.decode()))
    form = (F.when((text == "") | marked | (three % 100 >= changed), "plain")
             .when(four % 100 < suffix_first, "spm").otherwise("psm"))
    return docs.select("doc_id", text.alias("text"), form.alias("form"), one.alias("one"), two.alias("two")).mapInArrow(
        _cut, "doc_id long, form string, n long, prefix_chars long, middle_chars long, output string")


def restore(cut: DataFrame) -> DataFrame:
    """``cut`` (with form and output) and the text that each output was made from."""
    prepare_python(cut.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, borders in text_runs(batch, "output"):
                rows = batch.slice(row, end - row)
                form = rows.column("form").to_numpy(zero_copy_only=False)
                yield _appended(rows, {"text": _strings(*put_back(data, borders, form == "plain", form == "spm"))})

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    return cut.mapInArrow(run, f"{kept}, text string")
