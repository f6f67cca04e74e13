"""Find passages that documents share, word for word or nearly.

A passage is a run of at least ``least_words`` words; two are near copies if the sets of
their five-word shingles have a Jaccard similarity of at least 0.8.

1. Shingles are hashed, and a Cartesian tree over the hashes cuts each text into compact
   windows: all passages inside a window that contain its smallest hash have that hash as
   their signature. A text of n words needs only about 2 n / least_words windows.
2. A window is known by the words around its smallest hash: the 17 from there on, and the
   17 up to there. A shared passage holds one of the two runs in full, while a short common
   line fills neither. Several hash functions give near copies several chances.
3. Each window is joined with the first document that has the same run, not with all others,
   so a passage in thousands of documents gives thousands of pairs and not millions.
4. The pairs are verified on the whole texts, which also gives the passages' limits.
5. The first document may have only a piece of what later ones share. The stretches of
   ``least_words`` words around a run that it lacks are therefore joined once more, each with
   the first document that has the whole stretch or one much like it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import texts_of
from quarry.llm.words import mix, ngrams, slices, split_words
from quarry.session import shared_dir

LEAST_WORDS = 50
SIMILARITY = 0.8
SHINGLE = 5
RUN = 17
HASHES = 2
REACH = 2 * SHINGLE + 1  # shingles that a changed word or two put between equal pieces
PLACES = 1 << 14


def compact_windows(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Positions of the smallest value of each compact window of at least ``least`` values.

    A segment's smallest value ends up in one window; what lies left and right of it is cut
    in the same way. All segments of a level are cut at once. Of equal values the middle one
    counts, so that a text that repeats itself has few levels too.
    """
    found = [np.zeros(0, np.int64)]
    while True:
        keep = ends - starts >= least
        starts, ends = starts[keep], ends[keep]
        if not len(starts):
            return np.concatenate(found)
        sizes = ends - starts
        offsets = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        at = np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)
        part = values[at]
        smallest = np.flatnonzero(part == np.repeat(np.minimum.reduceat(part, offsets), sizes))
        first = np.searchsorted(smallest, offsets)
        ties = np.diff(np.append(first, len(smallest)))
        cut = at[smallest[first + ties // 2]]
        found.append(cut)
        starts, ends = np.concatenate((starts, cut + 1)), np.concatenate((cut, ends))


def _runs(texts: pa.Array, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash of a 17-word run) for both runs of every compact window."""
    words = split_words(texts)
    grams, runs = ngrams(words.hashes, SHINGLE), ngrams(words.hashes, RUN)
    starts, ends = words.first[:-1], words.first[1:]
    out_text, out_run = [], []
    for seed in range(HASHES):
        at = compact_windows(mix(grams, 100 + seed), starts, np.maximum(starts, ends - SHINGLE + 1), least_words - SHINGLE + 1)
        text = np.searchsorted(words.first, at, "right") - 1
        for first in (at, at - (RUN - SHINGLE)):
            inside = (first >= starts[text]) & (first + RUN <= ends[text])
            out_text.append(text[inside])
            out_run.append(runs[first[inside]])
    return np.concatenate(out_text), np.concatenate(out_run)


def _common_runs(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where the longest possible common stretches of at least RUN words begin, in a and in b, at all places of both.

    Text that both repeat has very many such places, so they come in parts of bounded size.
    """
    a, b = (ngrams(x, RUN - SHINGLE + 1) for x in (a, b))
    codes = np.unique(np.concatenate((a, b)), return_inverse=True)[1]
    wide = len(codes) + 2
    # Runs with what stands before them: a stretch begins where the runs are equal and the ones before them are not.
    before_a, before_b = (np.concatenate(([edge], x + 2))[:len(x)] for edge, x in enumerate((codes[:len(a)], codes[len(a):])))
    key_a, key_b = codes[:len(a)] * wide + before_a, codes[len(a):] * wide + before_b
    order = np.argsort(key_b, kind="stable")
    key_b, value = key_b[order], codes[:len(a)] * wide
    for low, high in ((np.searchsorted(key_b, value), np.searchsorted(key_b, key_a)),
                      (np.searchsorted(key_b, key_a, "right"), np.searchsorted(key_b, value + wide))):
        used = np.flatnonzero(high > low)
        ends = np.cumsum(high[used] - low[used])
        for first in range(0, int(ends[-1]) if len(ends) else 0, PLACES):
            number = np.arange(first, min(first + PLACES, ends[-1]))
            which = np.searchsorted(ends, number, "right")
            yield used[which], order[high[used[which]] - (ends[which] - number)]


def _may_reach(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, least: int) -> np.ndarray:
    """Which of the common stretches that begin at i and j have ``least`` shingles or another equal piece near them."""
    if len(i) < 16:  # quicker followed one by one
        return np.ones(len(i), bool)
    a, b = _edged(a, b, least)
    i, j, steps, near = i + REACH, j + REACH, np.arange(least), np.arange(REACH)
    differ = a[i[:, None] + steps] != b[j[:, None] + steps]
    size = np.where(differ.any(axis=1), differ.argmax(axis=1), least)
    found = size >= least
    for x, y in ((i + size, j + size), (i - REACH, j - REACH)):
        found |= (a[x[:, None] + near][:, :, None] == b[y[:, None] + near][:, None, :]).any(axis=(1, 2))
    return found


def _edged(a: np.ndarray, b: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the shingles of both texts, with REACH places before and ``least + REACH`` after that equal nothing."""
    codes = np.unique(np.concatenate((a, b)), return_inverse=True)[1].astype(np.int32)
    return tuple(np.pad(x, (REACH, least + REACH), constant_values=edge) for x, edge in ((codes[:len(a)], -1), (codes[len(a):], -2)))


def _equal_length(a: np.ndarray, b: np.ndarray, i: int, j: int) -> int:
    """How many values from i on in a equal those from j on in b."""
    done, step = 0, 64
    while True:
        n = min(step, len(a) - i - done, len(b) - j - done)
        differ = a[i + done:i + done + n] != b[j + done:j + done + n]
        if differ.any():
            return done + int(differ.argmax())
        done += n
        if n < step:
            return done
        step *= 2


def _onward(a: np.ndarray, b: np.ndarray, i: int, j: int) -> Iterator[tuple[int, int, int]]:
    """Equal pieces (start in a, start in b, length) that follow i and j with a changed word or two between them."""
    while True:
        x, y = np.nonzero(a[i:i + REACH, None] == b[None, j:j + REACH])
        if not len(x):
            return
        nearest = int(np.argmin(x + y))
        i, j = i + int(x[nearest]), j + int(y[nearest])
        size = _equal_length(a, b, i, j)
        yield i, j, size
        i, j = i + size, j + size


def _similar_stretches(a: np.ndarray, b: np.ndarray, pieces: list[tuple[int, int, int]],
                       least_words: int) -> Iterator[tuple[int, int, int, int, float]]:
    """The longest parts of a chain of equal pieces that are similar enough."""
    todo = [np.array(pieces)]
    while todo:
        part = todo.pop()
        start, other, size = part.T
        if size.sum() < SIMILARITY * (least_words - SHINGLE + 1) - 1e-6:
            continue
        gaps = np.concatenate(([0], (start + other)[1:] - (start + other + 2 * size)[:-1]))
        # Similar enough means that these gains and losses don't sum to less than zero.
        after = np.cumsum((1 - SIMILARITY) * size - SIMILARITY * gaps)
        before = after - (1 - SIMILARITY) * size
        first = np.searchsorted(-np.minimum.accumulate(before), -after - 1e-6)
        last = int(np.argmax(start + size - start[first]))
        i = int(first[last])
        low, high, there, there_end = (int(x) for x in (start[i], start[last] + size[last], other[i], other[last] + size[last]))
        if high - low + SHINGLE - 1 < least_words:
            continue
        similarity = 1.0
        if i < last:
            x, y = np.unique(a[low:high]), np.unique(b[there:there_end])
            common = len(np.intersect1d(x, y, assume_unique=True))
            similarity = common / (len(x) + len(y) - common)
        if similarity >= SIMILARITY:
            yield low, high + SHINGLE - 1, there, there_end + SHINGLE - 1, similarity
            todo += [part[:i], part[last + 1:]]
        else:  # words that repeat inside it count once, so a part may do where the whole does not
            cut = i + 1 + int(np.argmax(gaps[i + 1:last + 1]))
            todo += [part[:cut], part[cut:]]


def shared_passages(a: np.ndarray, b: np.ndarray, least_words: int) -> list[tuple[int, int, int, int, float]]:
    """Passages of text a that text b has too: (start, end, start in b, end in b, similarity); a and b are shingle hashes.

    All places in b count. Where several passages cover the same words of a, those that reach furthest are returned.
    """
    found, seen = [], set()
    for places in _common_runs(a, b):
        reaching = _may_reach(a, b, *places, least_words - SHINGLE + 1)
        for i, j in zip(*(x[reaching].tolist() for x in places)):
            if (i, j) in seen:
                continue
            size = _equal_length(a, b, i, j)
            back = [(len(a) - x - n, len(b) - y - n, n) for x, y, n in _onward(a[::-1], b[::-1], len(a) - i, len(b) - j)]
            pieces = [*back[::-1], (i, j, size), *_onward(a, b, i + size, j + size)]
            seen.update((x, y) for x, y, _ in pieces)
            if len(pieces) > 1:
                found += _similar_stretches(a, b, pieces, least_words)
            elif size + SHINGLE - 1 >= least_words:
                found.append((i, i + size + SHINGLE - 1, j, j + size + SHINGLE - 1, 1.0))
    chosen, covered, best = [], -1, None
    for passage in sorted(found, key=lambda p: (p[0], -p[1], -p[4])):
        if best and passage[0] > covered:
            chosen.append(best)
            covered, best = best[1], None
        if passage[1] > max(covered, best[1] if best else -1):
            if passage[0] > covered:
                chosen.append(passage)
                covered = passage[1]
            else:
                best = passage
    return chosen + ([best] if best else [])


def _wider_keys(words: np.ndarray, grams: np.ndarray, runs: np.ndarray, passages: list[tuple], least_words: int) -> np.ndarray:
    """Keys of the ``least_words`` long stretches around these runs that lie in none of the passages.

    Each stretch has the hash of its words, and one of its smallest shingle hashes, which near copies mostly share.
    """
    wanted = np.zeros(max(0, len(words) - least_words + 1), bool)
    for at in np.flatnonzero(np.isin(ngrams(words, RUN), runs)).tolist():
        wanted[max(0, at + RUN - least_words):at + 1] = True
    for start, end, *_ in passages:
        wanted[start:end - least_words + 1] = False
    if not wanted.any():
        return np.zeros(0, np.uint64)
    near = np.zeros(len(wanted), np.uint64)
    for seed in range(2):
        lowest, width, size = mix(grams, 200 + seed), 1, least_words - SHINGLE + 1
        while width < size:
            step = min(width, size - width)
            lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
        near = mix(near ^ lowest, seed)
    return np.unique(np.concatenate((ngrams(words, least_words)[wanted], near[wanted])))


def find_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages that a document shares with an earlier one.

    Returns doc_id, first_word, end_word, other_id, other_first_word, other_end_word and
    similarity. ``other_id`` is the smallest doc_id found to have the passage, so a passage
    in many documents gives one row for each of them but the first, and further rows only
    where others share more of the text around it. Words are runs of
    anything but ASCII white space; A-Z count as a-z. NULL and short texts share nothing, nor
    do rows without doc_id; repetitions inside one document, and rows that repeat its
    doc_id, are not reported. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null and text is not null")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for start, part in slices(batch.column("text")):
                text, run = _runs(part, least_words)
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids[start + text], pa.int64()),
                                                  "run": pa.array(run.view(np.int64))})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None, None  # the pairs of one other text mostly follow each other
        for batch in batches:
            rows = []
            ids = [batch.column(c).to_pylist() for c in ("doc_id", "other_id")]
            for i, pair in enumerate(zip(*ids)):
                words = split_words(batch.column("text")[i:i + 1]).hashes
                other = batch.column("other_text")[i]
                if last[0] != other:
                    last = other, ngrams(split_words(batch.column("other_text")[i:i + 1]).hashes, SHINGLE)
                a = ngrams(words, SHINGLE)
                found = shared_passages(a, last[1], least_words)
                rows += [(*pair, *passage, None) for passage in found]
                if batch.column("runs")[i].is_valid:
                    shared = batch.column("runs")[i].values.to_numpy().view(np.uint64)
                    keys = _wider_keys(words, a, shared, found, least_words).view(np.int64).tolist()
                    rows += [(*pair, None, None, None, None, None, key) for key in keys]
            columns = list(zip(*rows)) or [[]] * 8
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.float64(), pa.int64()])],
                ["doc_id", "other_id", "first_word", "end_word", "other_first_word", "other_end_word", "similarity", "run"])

    def with_first(members: DataFrame) -> DataFrame:
        """Each (doc_id, run) with the first document that has the run."""
        first = members.groupBy("run").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")) \
            .filter("other_id < last_id").select("run", "other_id").checkpoint()
        return members.join(first, "run").filter("doc_id <> other_id")

    def compared(pairs: DataFrame) -> DataFrame:
        needed = texts_of(texts, pairs.select("doc_id").union(pairs.select("other_id")))
        both = (pairs.join(needed, "doc_id")
                .join(needed.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other_text")), "other_id"))
        return both.select("doc_id", "other_id", "runs", "text", "other_text").mapInArrow(
            compare, "doc_id long, other_id long, first_word int, end_word int, other_first_word int, other_end_word int, "
                     "similarity double, run long")

    windows = texts.mapInArrow(runs, "doc_id long, run long")
    pairs = with_first(windows).groupBy("doc_id", "other_id").agg(F.collect_set("run").alias("runs")).checkpoint()
    found = compared(pairs).checkpoint()
    others = with_first(found.filter("run is not null").select("doc_id", "run")).select("doc_id", "other_id").distinct() \
        .join(pairs.select("doc_id", "other_id"), ["doc_id", "other_id"], "left_anti") \
        .withColumn("runs", F.lit(None).cast("array<long>")).checkpoint()
    return found.filter("run is null").union(compared(others)).drop("run")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return find_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
