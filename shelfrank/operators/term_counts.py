"""Document frequencies for many terms, without a cross join of terms and texts.

Terms are broadcast in blocks of bounded size. In one pass over each text, an Aho-Corasick automaton
finds all literal term matches and the substrings that patterns require. Each pattern is then only
evaluated on texts containing one of its required substrings. Only counts are shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from shelfrank.functions.patterns import PATTERN_SIGNS, compile_pattern
from shelfrank.operators.joins import union_by_name
from shelfrank.shipping import ship_package
from shelfrank.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
_BYTES_PER_TERM = 32

_COUNT_COLUMNS = ("literally", "as_pattern", "as_words")


def count_matching_texts(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Count the ``text`` rows matching each ``term`` in three modes, omitting unmatched terms.

    The modes are ``literally``, ``as_pattern`` and ``as_words`` (a pattern match with both term and
    text padded by a space on each side). Malformed patterns and nulls match nothing. Both inputs
    should be cheap to rescan, since they are read once per block of terms.
    """
    spark, terms = terms.sparkSession, terms.select("term").dropna()
    ship_package(spark)
    total_bytes = (
        terms.agg(F.sum(octet_length("term") + _BYTES_PER_TERM)).first()[0] or 0
    )
    num_blocks = 1 + total_bytes // BLOCK_BYTES
    schema = "term string, " + ", ".join(f"{name} long" for name in _COUNT_COLUMNS)

    def count_block_matches(block_id: int) -> DataFrame:
        block_df = terms.filter(
            pmod(xxhash64("term"), num_blocks) == block_id
        ).distinct()
        broadcast_terms = spark.sparkContext.broadcast(
            block_df.toArrow()["term"].to_pylist()
        )
        partial_counts_df = (
            texts.select("text")
            .dropna()
            .mapInArrow(partial(_count, broadcast_terms), schema)
        )
        counts_df = partial_counts_df.groupBy("term").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
        materialized_df = materialize(counts_df, "term-counts")
        broadcast_terms.destroy()
        return materialized_df

    return union_by_name(map(count_block_matches, range(num_blocks)))


class _TermMatcher:
    """Matches a block of distinct terms against batches of texts."""

    def __init__(self, terms: Sequence[str]):
        self._numbers = {term: i for i, term in enumerate(terms)}
        self._is_plain = np.array(
            [not re.search(PATTERN_SIGNS, term) for term in terms], bool
        )
        compiled = {
            i: compile_pattern(terms[i]) for i in np.flatnonzero(~self._is_plain)
        }
        self._patterns = [
            (i, pattern, pattern.required_strings())
            for i, pattern in compiled.items()
            if pattern
        ]
        self._needles = ahocorasick.Automaton()
        for substring in {*terms}.union(
            *(required for *_, required in self._patterns)
        ) - {""}:
            self._needles.add_word(substring, substring)
        self._needles.make_automaton()

    def count(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of texts each term matches as a literal and as a pattern."""
        inverted_index = defaultdict(list, {"": range(len(texts))})
        for row, text in enumerate(texts if len(self._needles) else ()):
            for substring in {substring for _, substring in self._needles.iter(text)}:
                inverted_index[substring].append(row)
        literal_counts = np.zeros(len(self._numbers), np.int64)
        for term in inverted_index.keys() & self._numbers.keys():
            literal_counts[self._numbers[term]] = len(inverted_index[term])
        pattern_counts = literal_counts * self._is_plain
        for term_index, pattern, required in self._patterns:
            if candidate_rows := {
                row
                for substring in required
                for row in inverted_index.get(substring, ())
            }:
                pattern_counts[term_index] = pattern.search(
                    [texts[row] for row in candidate_rows]
                ).sum()
        return literal_counts, pattern_counts


def _count(
    terms: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = _TermMatcher(terms.value)
    padded_matcher = _TermMatcher([f" {term} " for term in terms.value])
    totals = np.zeros((len(_COUNT_COLUMNS), len(terms.value)), np.int64)
    for batch in batches:
        texts = batch["text"].to_pylist()
        totals += [
            *matcher.count(texts),
            padded_matcher.count([f" {text} " for text in texts])[1],
        ]
    counts_batch = pa.record_batch(
        [pa.array(terms.value, pa.string()), *totals], ["term", *_COUNT_COLUMNS]
    )
    yield counts_batch.filter(totals.any(axis=0))
