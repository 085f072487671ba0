"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import jobs
from shelfrank.llm.bpe import BytePairCodec, BytePairVocabulary, merge_symbols
from shelfrank.llm.texts import Texts
from shelfrank.session import create_local_dataframe
from tests.llm.made_up_corpus import create_documents_df
from tests.support import collect_sorted_rows, get_sample_folder

PATH = jobs.resolve_vocabulary_path(jobs.TOKENIZER_FILE)
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|end",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "\xa0",
    "\x1c",
    "aaa",
    "7",
]
RECENT_UNICODE_LETTER = chr(0x558)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary(json.loads(Path(PATH).read_bytes()))


def test_merges_lowest_rank_first_and_skips_stale_entries():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (11, 11): (3, 1111)}
    assert merge_symbols([1, 2, 3], merges) == [1, 23]
    assert merge_symbols([1] * 5, merges) == [1111, 1]
    assert merge_symbols([], merges) == []


@settings(deadline=None, max_examples=300)
@given(
    text=st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, RECENT_UNICODE_LETTER]) | st.text()
    ).map("".join)
)
def test_encode_matches_reference_and_round_trips(library, vocabulary, text):
    ids = vocabulary.encode(Texts.of(pa.array([text])))
    assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert vocabulary.decode(ids).to_pylist() == [text]


def test_tokenization_matches_reference_across_unicode_planes(library, vocabulary):
    code_points = [cp for cp in range(0, 0x40000, 13) if not 0xD800 <= cp < 0xE000]
    text = " ".join(f"{chr(cp)}'s" for cp in code_points)
    assert (
        vocabulary.encode(Texts.of(pa.array([text])))[0].as_py()
        == library.encode(text).ids
    )


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 260) | st.integers(50_200, 50_300), max_size=12))
def test_decode_matches_reference(library, vocabulary, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize("corpus", ["odd", "sf0.001"])
def test_report_digests_match_reference(spark, library, odd_corpus, corpus):
    data_dir = odd_corpus if corpus == "odd" else get_sample_folder(corpus)
    expected = []
    for doc_id, text in collect_sorted_rows(
        jobs.read_quality_labels(spark, data_dir, "documents")["doc_id", "text"]
    ):
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(jobs.tokenization_report(spark, data_dir)) == expected


def test_codec_handles_edge_case_rows(spark):
    codec = BytePairCodec(spark, PATH)
    rows = [(None, None), (1, "same"), (1, "same"), (2, "ab" * 100_000)]
    for input_rows in (rows, []):
        decoded_columns = (
            codec.decode(codec.encode("text")),
            codec.round_trip("text")["decoded"],
        )
        decoded_df = create_documents_df(spark, input_rows).select(
            "doc_id", *decoded_columns
        )
        assert collect_sorted_rows(decoded_df) == [
            (doc_id, text or "", text or "") for doc_id, text in input_rows
        ]
    ids_df = create_local_dataframe(
        spark, [(None,), ([64, None, -1, 10**9, 65],)], "ids array<int>"
    ).coalesce(1)
    assert collect_sorted_rows(ids_df.select(codec.decode("ids"))) == [("",), ("ab",)]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, jobs.resolve_vocabulary_path("word_bpe_49k.json"))
