"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

A *window* is a substring of the minimum duplicate length. Each window selects a shorter substring
as its *anchor* based only on its content (winnowing; Schleimer et al., 2003), so equal windows have
equal anchors. A *segment* is the run of consecutive windows, a few dozen, that share an anchor.

1. Count anchors across the corpus. A segment whose anchor occurs once cannot be a duplicate.
2. Each shard builds a suffix array over its remaining segments and finds local duplicates from
   the longest common prefixes of adjacent suffixes.
3. Partition the array by anchor. Sorted runs for an anchor found in several shards are shuffled to
   one bucket and merged by binary search, avoiding an all-pairs comparison of shards.
4. Each shard removes its duplicates.

An anchor in a common line is a *hot key*: one bucket would receive different windows from every
shard. Its windows are therefore shuffled individually, by a hash of the whole window, and merged in
a tree reduction. Each group of shards forwards only its first occurrences to a larger group, so
bucket size does not grow with the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelfrank.llm import suffix_arrays
from shelfrank.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    list_parent_indices,
    pack,
    concat_ranges,
    run_offsets,
    sums,
    unpack,
)
from shelfrank.llm.shards import CountPool, DocumentShards
from shelfrank.llm.texts import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Texts,
    chain_hash,
    sliding_uint64,
    hash_strings,
)

_MAX_ANCHOR_BYTES = 32
_WINDOWS_PER_BATCH = 1 << 14
# Short keys are sufficient because overcounting only costs a little extra sorting.
_SPARE_BITS = 8
_NO_ID = np.iinfo(np.int64).max
# Maximum segments sent to a bucket per anchor, as a fraction of one shard's segments.
_HOT_KEY_FRACTION = 1 / 16
_MIN_FAN_IN = 16
# Sentinel anchor for the individually shuffled windows of hot anchors.
_SINGLE = 0

# Each row sent to a bucket holds either a shard's sorted runs or its local duplicates.
_REPEAT_COLUMNS = ("repeat_starts", "repeat_windows")
_RUN_COLUMNS = (
    "anchors",
    "doc_ids",
    "starts",
    "n_windows",
    "n_suffixes",
    "suffixes",
    "content",
)
_MESSAGE_SCHEMA = "shard long, bucket long, " + ", ".join(
    f"{name} binary" for name in (*_REPEAT_COLUMNS, *_RUN_COLUMNS)
)
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 3 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes per row.

    A UTF-8 byte is removed if it is part of a ``min_bytes`` substring that also starts earlier, in
    the same document or one with a smaller id. Matches are evaluated on the original input, may
    overlap, and never span documents. Ranges are maximal and end-exclusive.
    They can split a multi-byte character, which is why ``kept`` is binary.

    Null text is treated as empty. Rows with the same id are ordered by text, so one of several
    duplicate rows keeps its text. Null ids sort last. Even a very long text is sorted in a single
    task. All other columns are ignored, and an empty input returns no rows.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be 2 or more")
    shards = DocumentShards(docs, shard_bytes)
    anchor_bytes = min(_MAX_ANCHOR_BYTES, (min_bytes + 2) // 3)
    segments_per_byte = 2 / (min_bytes - anchor_bytes + 2)
    pool = shards.pool(int(segments_per_byte * shards.text_bytes), _SPARE_BITS)
    fan_in = max(_MIN_FAN_IN, int(_HOT_KEY_FRACTION * segments_per_byte * shard_bytes))
    deduplicator = _SubstringDeduplicator(
        min_bytes, anchor_bytes, shards.count, fan_in, pool
    )

    counts = pool.answer(shards.apply(deduplicator.count_anchors, CountPool.REQUESTS))
    messages = shards.apply_with(counts, deduplicator.sort_shard, _MESSAGE_SCHEMA)
    group_size = 1
    while group_size < shards.count:
        group_size *= fan_in
        messages = _merged(messages, partial(deduplicator.merge_bucket, group_size))
    return shards.apply_with(
        messages.select("shard", *_REPEAT_COLUMNS), deduplicator.cut, _RESULT_SCHEMA
    )


def _merged(messages: DataFrame, merge: Callable[[pa.Table], pa.Table]) -> DataFrame:
    return messages.groupBy("bucket").applyInArrow(
        lambda rows: merge(rows), _MESSAGE_SCHEMA
    )


class _Segments(NamedTuple):
    """Parallel arrays of each segment's anchor hash, first window position and window count."""

    anchors: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray

    def take(self, rows: np.ndarray) -> "_Segments":
        return _Segments(*(column[rows] for column in self))


@dataclass(frozen=True)
class _SubstringDeduplicator:
    """Executor-side logic for the four steps. Positions are byte offsets into a shard's texts.

    A bucket receives at most ``fan_in`` segments per anchor, or copies of a window per shard group.
    """

    window: int
    anchor_bytes: int
    n_shards: int
    fan_in: int
    pool: CountPool

    def count_anchors(self, shard: int, docs: pa.Table) -> pa.Table:
        """Build the shard's request for the corpus-wide counts of its anchors."""
        texts = Texts.of(docs["text"])
        anchors, _, counts = self._count(texts, self._segments(texts))
        return self.pool.request(shard, anchors, counts[:, None])

    def sort_shard(self, shard: int, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Return local duplicates and the sorted runs for anchors shared with other shards."""
        texts = Texts.of(docs["text"])
        segments = self._segments(texts)
        anchors, anchor_idx, local_counts = self._count(texts, segments)
        totals = CountPool.totals(anchors, responses)[anchor_idx, 0]
        is_repeated = totals > 1
        segments = segments.take(is_repeated)
        local_counts = local_counts[anchor_idx[is_repeated]]
        totals = totals[is_repeated]

        ranks, is_first = self._rank_windows(texts, segments)
        windows = concat_ranges(segments.starts, segments.n_windows)
        local_duplicates = _build_repeat_rows(
            np.full(np.sum(~is_first), shard), windows[~is_first]
        )

        segment_idx = list_parent_indices(lengths_to_offsets(segments.n_windows))
        doc_idx = np.searchsorted(texts.offsets, segments.starts, "right") - 1
        doc_ids = docs["doc_id"].fill_null(_NO_ID).to_numpy()[doc_idx]
        needs_shuffle = is_first & (totals > local_counts)[segment_idx]
        is_hot = (totals > self.fan_in)[segment_idx]
        cold = np.flatnonzero(needs_shuffle & ~is_hot)
        hot = np.flatnonzero(needs_shuffle & is_hot)
        per_window = segment_idx[cold], windows[cold], ranks[cold]
        runs = self._run_rows(texts, segments, doc_ids, *per_window)
        runs = runs.append_column("shard", pa.array(np.full(len(runs), shard)))
        origins = np.stack(
            [np.full(len(hot), shard), doc_ids[segment_idx[hot]], windows[hot]]
        )
        hot_rows = self._single_rows(texts.raw, windows[hot], origins, self.fan_in)
        return pa.concat_tables(
            [local_duplicates, runs, hot_rows], promote_options="default"
        )

    def merge_bucket(self, group_size: int, rows: pa.Table) -> pa.Table:
        """Return a bucket's new and pass-through duplicates, plus windows for the next round."""
        runs = rows.select(["shard", *_RUN_COLUMNS]).drop_null()
        anchors, row_offsets = unpack(runs["anchors"])
        doc_ids, starts, n_windows, n_suffixes, suffixes = (
            unpack(runs[name])[0] for name in _RUN_COLUMNS[1:-1]
        )
        shards = runs["shard"].to_numpy()[list_parent_indices(row_offsets)]
        decompress = zstandard.ZstdDecompressor().decompress
        content = b"".join(map(decompress, runs["content"].to_pylist()))
        content_offsets = lengths_to_offsets(n_windows + self.window - 1)
        is_single = anchors == _SINGLE
        offsets = run_offsets(shards, anchors, np.cumsum(is_single))
        anchors[is_single] = self._hashes(
            content, content_offsets[:-1][is_single]
        ).view(np.int64)
        lengths = sums(n_suffixes, offsets)
        suffixes += np.repeat(content_offsets[offsets[:-1]], lengths)

        # Sort segments into corpus order so that the earlier window has the smaller offset.
        corpus_order = np.lexsort((starts, shards, doc_ids))
        sorted_texts = Texts.of(
            to_binary_array(content, content_offsets).take(corpus_order)
        )
        shifts = sorted_texts.offsets[np.argsort(corpus_order)] - content_offsets[:-1]
        suffixes += shifts[np.searchsorted(content_offsets, suffixes, "right") - 1]

        run_anchors = anchors[offsets[:-1]]
        by_anchor = np.argsort(run_anchors)
        suffixes = suffixes[
            concat_ranges(lengths_to_offsets(lengths)[by_anchor], lengths[by_anchor])
        ]
        duplicates = suffix_arrays.find_duplicates_across_runs(
            sorted_texts.raw,
            suffixes,
            lengths[by_anchor],
            run_anchors[by_anchor],
            self.window,
        )

        duplicates.sort()
        duplicate_offsets = np.searchsorted(duplicates, sorted_texts.offsets)
        by_shard = np.argsort(shards[corpus_order], kind="stable")
        counts = np.diff(duplicate_offsets)[by_shard]
        segments = corpus_order[by_shard]
        shard_shifts = np.repeat(
            starts[segments] - sorted_texts.offsets[by_shard], counts
        )
        windows = (
            duplicates[concat_ranges(duplicate_offsets[by_shard], counts)]
            + shard_shifts
        )
        duplicate_rows = _build_repeat_rows(
            np.repeat(shards[segments], counts), windows
        )
        passthrough_rows = (
            rows.select(duplicate_rows.column_names)
            .drop_null()
            .cast(duplicate_rows.schema)
        )

        should_forward = (
            is_single[corpus_order]
            & (np.diff(duplicate_offsets) == 0)
            & (group_size < self.n_shards)
        )
        origins = np.stack([shards, doc_ids, starts])[:, corpus_order[should_forward]]
        positions = sorted_texts.offsets[:-1][should_forward]
        forwarded_rows = self._single_rows(
            sorted_texts.raw, positions, origins, group_size * self.fan_in
        )
        return pa.concat_tables(
            [duplicate_rows, passthrough_rows, forwarded_rows],
            promote_options="default",
        )

    def cut(self, _shard: int, docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the bytes covered by duplicate windows from the shard's documents."""
        texts = Texts.of(docs["text"])
        starts, n_windows = (unpack(duplicates[name])[0] for name in _REPEAT_COLUMNS)
        order = np.argsort(starts)
        starts, ends = self._covered(texts, starts[order], n_windows[order])
        offsets = np.searchsorted(starts, texts.offsets)
        sizes = np.diff(texts.offsets)
        doc_starts = texts.offsets[list_parent_indices(offsets)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_bytes = _concat_byte_ranges(
            texts.raw, np.append(0, ends), np.append(starts, len(texts.raw))
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": sizes,
                "removed": pa.ListArray.from_arrays(offsets, spans),
                "kept": to_binary_array(
                    kept_bytes, lengths_to_offsets(sizes - sums(ends - starts, offsets))
                ),
            }
        )

    def _segments(self, texts: Texts) -> _Segments:
        """Return the ordered segments covering all windows that do not cross a text boundary."""
        changes, anchor_starts = self._anchor_changes(texts.raw)
        window_ends = np.maximum(
            texts.offsets[1:] - self.window + 1, texts.offsets[:-1]
        )
        boundaries, _ = np.unique_counts(
            np.concatenate([changes, texts.offsets, window_ends])
        )
        starts = boundaries[:-1]
        in_bounds = (
            starts < window_ends[np.searchsorted(texts.offsets, starts, "right") - 1]
        )
        anchor_starts = anchor_starts[
            np.searchsorted(changes, starts[in_bounds], "right") - 1
        ]
        anchors = hash_strings(
            texts.raw, anchor_starts, np.full(len(anchor_starts), self.anchor_bytes)
        )
        return _Segments(
            anchors.clip(min=_SINGLE + 1),
            starts[in_bounds],
            np.diff(boundaries)[in_bounds],
        )

    def _count(self, texts: Texts, segments: _Segments) -> tuple[np.ndarray, ...]:
        """Return the shard's distinct anchors, each segment's anchor index and per-anchor counts.

        The count is the number of distinct segments the shard would send, and at least two if the
        anchor repeats locally. A segment is identified by its first and last windows, which
        together cover it.
        """
        anchors, _, anchor_idx, counts = np.unique_all(segments.anchors)
        recurring = np.flatnonzero(counts[anchor_idx] > 2)
        _, starts, n_windows = segments.take(recurring)
        boundary_hashes = (
            self._hashes(texts.raw, pos) for pos in (starts, starts + n_windows - 1)
        )
        _, distinct_idx = np.unique(chain_hash(*boundary_hashes), return_index=True)
        distinct_counts = np.bincount(
            anchor_idx[recurring[distinct_idx]], minlength=len(anchors)
        )
        return anchors, anchor_idx, np.maximum(distinct_counts, counts.clip(max=2))

    def _hashes(self, raw: bytes, windows: np.ndarray) -> np.ndarray:
        """Hash the full contents of each window."""
        chunks = sliding_uint64(raw)
        hashes = np.zeros(len(windows), np.uint64)
        for offset in range(0, self.window, 8):
            chunk = (
                chunks[windows + offset] & LOW_BYTE_MASKS[min(8, self.window - offset)]
            )
            hashes = chain_hash(hashes, chunk)
        return hashes

    def _anchor_changes(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows where the selected anchor changes, and each new anchor's position.

        Each window selects the leftmost candidate whose leading bytes have the smallest hash.
        """
        chunks = sliding_uint64(raw)
        n_candidates = self.window - self.anchor_bytes + 1
        anchor_starts = np.empty(max(0, len(raw) - self.window + 1), np.uint32)
        for start in range(0, len(anchor_starts), _WINDOWS_PER_BATCH):
            end = min(start + _WINDOWS_PER_BATCH, len(anchor_starts)) + n_candidates - 1
            hashes = (
                chunks[start:end] & LOW_BYTE_MASKS[min(8, self.anchor_bytes)]
            ) * GOLDEN_RATIO_64
            minima = hashes >> 32 << 32 | np.arange(start, end, dtype=np.uint64)
            width = 1
            while step := min(width, n_candidates - width):
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            anchor_starts[start : start + len(minima)] = minima
        changes = run_offsets(anchor_starts)[:-1]
        return changes, anchor_starts[changes].astype(np.int64)

    def _rank_windows(
        self, texts: Texts, segments: _Segments
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's suffix array rank and whether it is the first local occurrence."""
        starts, ends = self._covered(texts, segments.starts, segments.n_windows)
        content = _concat_byte_ranges(texts.raw, starts, ends)
        shifts = lengths_to_offsets(ends - starts)[:-1] - starts
        shifted_starts = (
            segments.starts
            + shifts[np.searchsorted(starts, segments.starts, "right") - 1]
        )

        order = suffix_arrays.build_suffix_array(content, self.window)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        lcp = suffix_arrays.build_lcp_array(content, order, ranks, self.window)
        ranks = ranks[concat_ranges(shifted_starts, segments.n_windows)]
        substring_ids = np.cumsum(lcp < self.window)[ranks]
        window_idx = np.arange(len(ranks))
        first_idx = np.full(len(order) + 1, len(ranks))
        np.minimum.at(first_idx, substring_ids, window_idx)
        return ranks, first_idx[substring_ids] == window_idx

    def _run_rows(
        self,
        texts: Texts,
        segments: _Segments,
        doc_ids: np.ndarray,
        segment_idx: np.ndarray,
        windows: np.ndarray,
        ranks: np.ndarray,
    ) -> pa.Table:
        """Build one row per bucket with the windows' segments and a rank-sorted run per anchor.

        Each window is stored as an offset from the start of its anchor's segments in ``content``.
        """
        n_suffixes = np.bincount(segment_idx, minlength=len(doc_ids))
        selected = np.flatnonzero(n_suffixes)
        buckets = (segments.anchors[selected] % self.n_shards).astype(np.int64)
        selected = selected[np.lexsort((segments.anchors[selected], buckets))]
        buckets.sort()
        anchors, starts, n_windows = segments.take(selected)

        sizes = n_windows + self.window - 1
        runs = run_offsets(anchors)
        content_offsets, run_idx, shifts = lengths_to_offsets(sizes), *np.zeros(
            (2, len(doc_ids)), np.int64
        )
        run_idx[selected] = list_parent_indices(runs)
        shifts[selected] = (
            content_offsets[:-1] - content_offsets[runs[run_idx[selected]]] - starts
        )
        suffixes = (windows + shifts[segment_idx])[
            np.argsort(run_idx[segment_idx] << 32 | ranks)
        ]

        rows = run_offsets(buckets)
        content = Texts(
            _concat_byte_ranges(texts.raw, starts, starts + sizes),
            content_offsets[rows],
        )
        per_segment = (
            anchors,
            doc_ids[selected],
            starts,
            n_windows,
            n_suffixes[selected],
        )
        columns = [
            buckets[rows[:-1]],
            *(pack(values, rows) for values in per_segment),
            pack(suffixes, lengths_to_offsets(n_suffixes[selected])[rows]),
            _compress_contents(content),
        ]
        return pa.table(columns, ["bucket", *_RUN_COLUMNS])

    def _single_rows(
        self, raw: bytes, windows: np.ndarray, origins: np.ndarray, group_size: int
    ) -> pa.Table:
        """Build one row per shard and bucket, storing each window of ``raw`` as its own run.

        The three rows of ``origins`` are each window's shard, document id and offset in that shard.
        """
        shard_groups = (origins[0] // group_size).astype(np.uint64)
        buckets = (
            chain_hash(self._hashes(raw, windows), shard_groups) % self.n_shards
        ).astype(np.int64)
        order = np.lexsort((origins[0], buckets))
        shards, doc_ids, starts, buckets, windows = np.vstack(
            [origins, buckets, windows]
        )[:, order]
        rows = run_offsets(buckets, shards)
        ones = np.ones(len(order), np.int64)
        content = Texts(
            _concat_byte_ranges(raw, windows, windows + self.window), rows * self.window
        )
        per_window = _SINGLE * ones, doc_ids, starts, ones, ones, 0 * ones
        columns = [
            *(pack(values, rows) for values in per_window),
            _compress_contents(content),
        ]
        names = ["shard", "bucket", *_RUN_COLUMNS]
        return pa.table([shards[rows[:-1]], buckets[rows[:-1]], *columns], names)

    def _covered(
        self, texts: Texts, starts: np.ndarray, n_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge runs of windows, sorted by start, into maximal byte ranges within each text."""
        ends = starts + n_windows + self.window - 1
        cumulative_gaps = np.cumsum(starts > np.roll(ends, 1))
        offsets = run_offsets(
            cumulative_gaps, np.searchsorted(texts.offsets, starts, "right")
        )
        return starts[offsets[:-1]], ends[offsets[1:] - 1]


def _concat_byte_ranges(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return b"".join(raw[start:end] for start, end in spans)


def _compress_contents(contents: Texts) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, contents), pa.binary()
    )


def _build_repeat_rows(shards: np.ndarray, windows: np.ndarray) -> pa.Table:
    """Run-length encode duplicate windows into one row per shard, routed to its own bucket."""
    runs = run_offsets(shards, windows - np.arange(len(windows)))
    shards = shards[runs[:-1]]
    rows = run_offsets(shards)
    columns = [
        *[shards[rows[:-1]]] * 2,
        pack(windows[runs[:-1]], rows),
        pack(np.diff(runs), rows),
    ]
    return pa.table(columns, ["shard", "bucket", *_REPEAT_COLUMNS])
