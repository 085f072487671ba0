"""Map rare spelling variants to a frequent word at edit distance 1.

1. Count words and build a dictionary of variable-length grams from the vocabulary.
2. Partition the vocabulary into *blocks* small enough to index. A block owns the edits within a
   range of character positions and holds the words that match outside that range. Oversized blocks
   are split by halving the range, so each neighbour pair belongs to exactly one bounded-size block.
3. Each task merges the inverted lists of its blocks' grams and verifies the candidates. It emits
   only a neighbour count and the best neighbour per word, never the pairs.
4. Resolve each word's chain of forms to its root by pointer doubling.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfrank.llm.arrays import is_run_start
from shelfrank.llm.expressions import ascii_lower
from shelfrank.llm.variable_grams import GramDictionary, GramIndex, Spelled
from shelfrank.operators.joins import look_up, union_by_name
from shelfrank.operators.ordering import get_partition_count
from shelfrank.sources.scratch import materialize

LATIN_1_LETTERS = r"[A-Za-zÀ-ÿ]"

_SYMBOLS_PER_INDEX = 400_000
_INDEXES_PER_TASK = 4
_BLOCK_COLUMNS = ("block", "length", "low", "high")
_NEIGHBOURS_SCHEMA = "word string, n_near long, best string, best_n long"


def word_occurrences(
    docs: DataFrame, min_length: int = 7, letters: str = LATIN_1_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``.

    ASCII letters are lowercased. Null or empty texts yield no words, and long texts are not
    truncated. Every row is processed regardless of its id. All other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"{letters}{{{max(1, min_length)},}}"), 0)
    matches_df = docs.select("doc_id", explode(matches).alias("run"))
    return matches_df.select("doc_id", ascii_lower(col("run")).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return the count ``n`` per ``word``, filtered by minimum length (code points) and count."""
    by_word = occurrences.filter(F.length("word") >= min_length).groupBy("word")
    return by_word.agg(count("*").alias("n")).filter(col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame,
    min_ratio: float = 10,
    dictionary: GramDictionary | None = None,
    block_words: int = 500,
) -> DataFrame:
    """Return ``form``, ``root``, count ``n``, ``n_near`` and ``form_n`` for each ``word``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point;
    ``n_near`` is the neighbour count. A word's ``form`` is its most frequent neighbour, provided
    that neighbour's count ``form_n`` is at least ``min_ratio`` times ``n``, and null otherwise.
    ``root`` is the end of the chain of forms. ``dictionary`` (fitted here by default) and
    ``block_words`` only affect performance.

    Ties between neighbours are broken by code-point order. Counts of duplicate words are summed.
    Rows without a word or a positive count are dropped. Words may be empty or very long.
    All other columns are ignored, and an empty input returns no rows.
    """
    if min_ratio <= 1 or block_words < 1:
        raise ValueError("min_ratio must exceed 1 and block_words be positive")
    by_word = vocabulary.filter("word IS NOT NULL AND n > 0").groupBy("word")
    words_df = materialize(
        by_word.agg(F.sum("n").cast("long").alias("n")), "vocabulary"
    )
    neighbours_df = _find_neighbours(
        words_df, dictionary or GramDictionary.fit(words_df), block_words
    )
    has_form = col("best_n") >= min_ratio * col("n")
    forms_df = words_df.join(neighbours_df, "word", "left").select(
        "word",
        when(has_form, col("best")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(has_form, col("best_n")).alias("form_n"),
    )
    forms_df = materialize(forms_df, "forms")
    root = coalesce("root", "word").alias("root")
    resolved_df = forms_df.join(_roots(forms_df), "word", "left")
    return resolved_df.select("word", "form", root, "n", "n_near", "form_n")


def _find_neighbours(
    words_df: DataFrame, dictionary: GramDictionary, block_words: int
) -> DataFrame:
    """Return ``n_near``, the ``best`` neighbour and its count ``best_n`` per matched word."""
    spark = words_df.sparkSession
    blocks_df = _assign_blocks(words_df, block_words)
    dictionary_bc = spark.sparkContext.broadcast(dictionary)
    n_symbols = blocks_df.agg(F.sum(col("length") + 2)).first()[0] or 0
    n_tasks = max(
        get_partition_count(spark),
        n_symbols // (_SYMBOLS_PER_INDEX * _INDEXES_PER_TASK),
    )
    by_index = (
        blocks_df.withColumn("index", pmod("block", lit(n_tasks * _INDEXES_PER_TASK)))
        .repartition(n_tasks, "index")
        .groupBy("index")
    )
    matches_df = by_index.applyInArrow(
        lambda rows: _search_blocks(dictionary_bc.value, rows), _NEIGHBOURS_SCHEMA
    )
    best = F.min(struct((-col("best_n")).alias("rarity"), "best", "best_n")).alias(
        "top"
    )
    per_word_df = matches_df.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return per_word_df.select("word", "n_near", "top.best", "top.best_n")


def _assign_blocks(words_df: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to blocks, both as the longer and as the shorter word of a pair.

    ``length`` is the length of a block's longer words, and the block owns edits at positions
    ``[low, high)``. A one-character range cannot be split; the alphabet size bounds such a block.
    """
    length = col("length")
    low = col("low")
    high = col("high")
    block_key = xxhash64(
        length, low, high, F.left("word", low), F.right("word", length - high)
    )
    middle = shiftright(low + high, 1)
    word_length = F.length("word")
    bounds = (low, middle), (middle, high)
    halves = array(
        *[struct(start.alias("low"), end.alias("high")) for start, end in bounds]
    )

    pending_df = words_df.withColumn(
        "length", explode(array(word_length, word_length + 1))
    )
    pending_df = pending_df.withColumns({"low": lit(0), "high": length}).withColumn(
        "block", block_key
    )
    finished_dfs = []
    while True:
        sizes_df = pending_df.filter(high - low > 1).groupBy("block").count()
        oversized_df = materialize(
            sizes_df.filter(col("count") > block_words).drop("count"), "overfull"
        )
        if oversized_df.isEmpty():
            return union_by_name([*finished_dfs, pending_df])
        finished_dfs.append(pending_df.join(oversized_df, "block", "left_anti"))
        to_split_df = pending_df.join(oversized_df, "block", "left_semi")
        split_df = to_split_df.select("word", "n", length, inline(halves))
        pending_df = materialize(split_df.withColumn("block", block_key), "blocks")


def _search_blocks(dictionary: GramDictionary, rows: pa.Table) -> pa.Table:
    """Return each word's neighbour count and best neighbour over the pairs these blocks own.

    ``rows`` must contain complete blocks.
    """
    rows = rows.append_column("own_length", pc.utf8_length(rows["word"]))
    rows = rows.sort_by(
        [(name, "ascending") for name in (*_BLOCK_COLUMNS, "own_length")]
    )
    block, length, low, high, word_length = (
        rows[c].to_numpy() for c in (*_BLOCK_COLUMNS, "own_length")
    )
    block_ids = np.cumsum(is_run_start(block, length, low, high))
    index = GramIndex(Spelled.of(rows["word"]), block_ids, dictionary)

    by_frequency = pc.sort_indices(
        rows, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(by_frequency)
    n_near = np.zeros(len(rows), np.int64)
    best_rank = np.full(len(rows), len(rows))
    for left, right, edit_position in index.near_pairs(
        np.flatnonzero(word_length == length)
    ):
        in_range = (low[left] <= edit_position) & (edit_position < high[left])
        for word, neighbour in (left[in_range], right[in_range]), (
            right[in_range],
            left[in_range],
        ):
            np.add.at(n_near, word, 1)
            np.minimum.at(best_rank, word, ranks[neighbour])

    matched = np.flatnonzero(n_near)
    best_neighbours = rows.take(by_frequency[best_rank[matched]])
    columns = (
        rows["word"].take(matched),
        n_near[matched],
        best_neighbours["word"],
        best_neighbours["n"],
    )
    return pa.table(columns, ["word", "n_near", "best", "best_n"])


def _roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, halving the path in each iteration."""
    pointers_df = forms_df.filter(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hop_df = materialize(
            look_up(pointers_df, pointers_df.toDF("root", "onward"), ["root"]), "roots"
        )
        if next_hop_df.filter(isnotnull("onward")).isEmpty():
            return next_hop_df.drop("onward")
        pointers_df = next_hop_df.select(
            "word", coalesce("onward", "root").alias("root")
        )
