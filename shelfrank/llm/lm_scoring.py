"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained, one on the target documents and one on the whole corpus. They share
the same order, smoothing and vocabulary, so the difference between their losses on a document
measures how much closer it is to the target than to the corpus. Both models stay distributed: each
shard fetches only the counts of its own n-grams.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfrank.llm.arrays import list_parent_indices, run_offsets
from shelfrank.llm.shards import BYTES_PER_WORD, CountPool, DocumentShards
from shelfrank.llm.texts import Texts, chain_hash

_SCORES_SCHEMA = (
    "doc_id long, in_target boolean, n_tokens long, n_unknown long,"
    " target_loss double, background_loss double"
)
# Two sentinel word hashes, and the keys of two corpus statistics that are aggregated like n-grams.
_BOUNDARY, _UNKNOWN, _TOKEN_COUNT, _VOCABULARY_SIZE = chain_hash(
    np.arange(4, dtype=np.uint64), 1
)
_WHOLE_WORD = 1 << 24
_BACKGROUND, _TARGET = 0, 1


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    min_count: int = 2,
    prior_weight: float = 20.0,
    shard_bytes: int = 8 << 20,
    spare_bits: int | None = 20,
) -> DataFrame:
    """Return each row's losses in bits per token and its ``score``: target minus background loss.

    Lower scores are closer to the target, the documents whose ``doc_id`` is in ``target_ids``.
    Tokens are whitespace-separated words with A-Z lowercased, plus an end-of-document token. Both
    models map words seen fewer than ``min_count`` times in the target to a single unknown token.
    Unigrams use add-one smoothing, and each higher order is smoothed towards the order below. The
    prior's weight is ``prior_weight`` times the square root of the context count, since the number
    of distinct words following a context grows at about that rate. A document is scored with its
    own n-grams excluded (leave-one-out), so being in the target gives it no advantage.

    N-grams are counted by hash, truncated so that about one in ``2 ** spare_bits`` collides with
    another. With ``None``, hashes keep 63 bits, which roughly doubles the shuffle size for counts.

    Null or empty text has only the end token, and long text is scored in full in a single task.
    Every row is counted and scored, including duplicates; a null id is never in the target. With no
    target documents, every word is unknown. Other columns are ignored regardless of name, and
    empty input returns no rows.
    """
    if order < 1 or min_count < 1 or prior_weight <= 0:
        raise ValueError("order, min_count and prior_weight must be positive")
    shards = DocumentShards(docs, shard_bytes)
    n_words = shards.text_bytes // BYTES_PER_WORD
    n_keys = {"words": n_words, "grams": n_words * max(1, order - 1)}
    pools = {topic: shards.pool(n, spare_bits) for topic, n in n_keys.items()}
    scorer = _LanguageModelScorer(order, min_count, prior_weight, *pools.values())

    def append_global_counts(
        side_input: DataFrame, count_fn: Callable[..., pa.Table], topic: str
    ) -> DataFrame:
        requests = shards.apply_with(side_input, count_fn, CountPool.REQUESTS)
        responses = pools[topic].answer(requests).withColumn("topic", lit(topic))
        return side_input.unionByName(responses, allowMissingColumns=True)

    doc_id = col("doc_id").cast("long")
    side_input = (
        target_ids.filter(doc_id.isNotNull())
        .select(shards.holding(doc_id), doc_id)
        .distinct()
    )
    side_input = append_global_counts(side_input, scorer.count_words, "words")
    side_input = append_global_counts(side_input, scorer.count_grams, "grams")
    scored = shards.apply_with(side_input, scorer.score, _SCORES_SCHEMA)
    return scored.withColumn("score", col("target_loss") - col("background_loss"))


class _TokenStream:
    """The concatenated tokens of a shard's documents."""

    def __init__(self, docs: pa.Table, side_input: pa.Table):
        words = Texts.of(docs["text"]).lower().words()
        self.tokens = np.insert(words.hashes(), words.offsets[1:], _BOUNDARY)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.doc_of = list_parent_indices(self.offsets)
        self.in_target = pc.is_in(
            docs["doc_id"], side_input["doc_id"].drop_null()
        ).to_numpy()

    def count(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given one key per token, return the distinct keys, inverse indices and both models' counts."""
        encoded = pa.array(keys).dictionary_encode()
        distinct_keys, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        key_indices = ranks[encoded.indices.to_numpy()]
        target_counts = np.bincount(
            key_indices[self.in_target[self.doc_of]], minlength=len(distinct_keys)
        )
        return (
            distinct_keys,
            key_indices,
            np.column_stack([np.bincount(key_indices), target_counts]),
        )

    def before(self, values: np.ndarray, fill_value: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for each document's first token."""
        shifted = np.roll(values, 1, axis=0)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def without_own(self, totals: np.ndarray, key_indices: np.ndarray) -> np.ndarray:
        """Return leave-one-out counts: each token's totals minus its own document's contribution."""
        sorted_pairs = np.sort(key_indices << 32 | np.arange(len(key_indices)))
        positions = sorted_pairs & 0xFFFFFFFF
        in_doc_counts = np.empty_like(key_indices)
        run_lengths = np.diff(run_offsets(sorted_pairs >> 32, self.doc_of[positions]))
        in_doc_counts[positions] = np.repeat(run_lengths, run_lengths)
        adjusted_counts = totals.take(key_indices, axis=0)
        adjusted_counts[:, _BACKGROUND] -= in_doc_counts
        adjusted_counts[:, _TARGET] -= in_doc_counts * self.in_target[self.doc_of]
        return adjusted_counts

    def per_doc(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.bincount(self.doc_of, values, len(self.in_target))


@dataclass(frozen=True)
class _LanguageModelScorer:
    """Scores a shard in three passes: count words, count n-grams over the vocabulary, then score."""

    order: int
    min_count: int
    prior_weight: float
    word_pool: CountPool
    gram_pool: CountPool

    def count_words(self, shard: int, docs: pa.Table, side_input: pa.Table) -> pa.Table:
        stream = _TokenStream(docs, side_input)
        words, _, counts = stream.count(stream.tokens)
        return self.word_pool.request(shard, words, counts)

    def count_grams(self, shard: int, docs: pa.Table, side_input: pa.Table) -> pa.Table:
        keys, _, counts = zip(
            *self._grams(_TokenStream(docs, side_input), side_input), strict=True
        )
        return self.gram_pool.request(
            shard, np.concatenate(keys), np.concatenate(counts)
        )

    def score(self, _shard: int, docs: pa.Table, side_input: pa.Table) -> pa.Table:
        stream = _TokenStream(docs, side_input)
        keys, key_indices, _ = zip(*self._grams(stream, side_input), strict=True)
        global_counts = CountPool.totals(
            np.concatenate(keys), _filter_by_topic(side_input, "grams"), 2
        )
        scaled_vocab_size, *totals = np.split(
            global_counts, np.cumsum([len(part) for part in keys[:-1]])
        )
        vocab_size = round(scaled_vocab_size[0, _BACKGROUND] / _WHOLE_WORD) + len(
            (_BOUNDARY, _UNKNOWN)
        )

        counts = map(stream.without_own, totals, key_indices[1:])
        n_tokens = next(counts)
        ngram_counts = next(counts)
        probability = (ngram_counts + 1) / (n_tokens + vocab_size)
        n_docs = ngram_counts[stream.offsets[1:] - 1]
        for next_order_counts in counts:
            context_counts = stream.before(ngram_counts, n_docs)
            ngram_counts = next_order_counts
            prior = self.prior_weight * np.sqrt(1 + context_counts)
            probability = (ngram_counts + prior * probability) / (
                context_counts + prior
            )

        lengths = np.diff(stream.offsets)
        loss = -np.log2(probability)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "in_target": stream.in_target,
                "n_tokens": lengths,
                "n_unknown": stream.per_doc(stream.tokens == _UNKNOWN).astype(np.int64),
                "target_loss": stream.per_doc(loss[:, _TARGET]) / lengths,
                "background_loss": stream.per_doc(loss[:, _BACKGROUND]) / lengths,
            }
        )

    def _grams(self, stream: _TokenStream, side_input: pa.Table) -> list[tuple]:
        """Mask out-of-vocabulary tokens in place; count the vocabulary and n-grams up to ``order``.

        Each shard weights a vocabulary word by its local fraction of that word's occurrences, so
        summing across all shards gives the vocabulary size.
        """
        words, word_indices, local_counts = stream.count(stream.tokens)
        global_counts = CountPool.totals(
            words, _filter_by_topic(side_input, "words"), 2
        )
        is_word = words != _BOUNDARY
        in_vocab = is_word & (global_counts[:, _TARGET] >= self.min_count)
        words = np.where(is_word & ~in_vocab, _UNKNOWN, words)
        stream.tokens = words[word_indices]
        vocab_share = round(
            _WHOLE_WORD
            * (
                local_counts[in_vocab, _BACKGROUND]
                / global_counts[in_vocab, _BACKGROUND]
            ).sum()
        )

        vocab_size_entry = (
            np.array([_VOCABULARY_SIZE]),
            None,
            np.array([[vocab_share, 0]]),
        )
        token_count_entry = (
            np.array([_TOKEN_COUNT]),
            np.zeros_like(word_indices),
            local_counts.sum(axis=0, keepdims=True),
        )
        # Unigrams are already counted; only the counts of unknown words need to be merged.
        unigrams = chain_hash(np.full(len(words), _TOKEN_COUNT), words)
        keys, inverse = np.unique(unigrams, return_inverse=True)
        counts = np.column_stack(
            [np.bincount(inverse, model_counts) for model_counts in local_counts.T]
        ).astype(np.int64)
        entries = [
            vocab_size_entry,
            token_count_entry,
            (keys, inverse[word_indices], counts),
        ]
        ngrams = unigrams[word_indices]
        for length in range(1, self.order):
            ngrams = chain_hash(
                stream.before(ngrams, _TOKEN_COUNT + length), stream.tokens
            )
            entries.append(stream.count(ngrams))
        return entries


def _filter_by_topic(side_input: pa.Table, topic: str) -> pa.Table:
    return side_input.filter(pc.equal(side_input["topic"], topic))
