"""Tests for cached tokenization and lossless round trips through the range coder and token files."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer, pre_tokenizers

from castgauge.llm.queries import token_file_digests
from castgauge.llm.range_coder import decode_ids, encode_ids
from castgauge.llm.token_files import decode_block, read_token_files, write_token_files
from castgauge.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    as_bytes,
    make_edge_case_rows,
    crc32_of,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of, session_settings, collect_sorted_tuples

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r  \u0085\x1c'.,!|<1aZé×Σİẞ́ǅ字😀",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.characters(codec="utf-8", max_codepoint=0x600)
    ).map("".join)
)


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, "word_bpe_49k.json", "uncut"])
def test_cached_encoder_matches_full_text_tokenization(name, special_as_text):
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE if name == "uncut" else name)
    )
    if name == "uncut":
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=True, use_regex=False
        )
    tokenizer.encode_special_tokens = special_as_text
    encoder = Encoder(tokenizer.to_str(), special_as_text, max_cached_words=50)

    @given(TEXTS_STRATEGY)
    @settings(deadline=None, database=None, max_examples=150)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected

    assert_matches_tokenizer()


@given(
    st.integers(1, 40_000),
    st.sampled_from([1, 2, 300, 250_000]),
    st.floats(1.01, 4),
    st.integers(0, 99),
)
@settings(deadline=None, database=None, max_examples=30)
def test_range_coder_round_trip(n_tokens, vocab_size, skew, seed):
    ids = (np.random.default_rng(seed).zipf(skew, n_tokens) % vocab_size).astype("<u4")
    np.testing.assert_array_equal(decode_ids(encode_ids(ids)), ids)


@pytest.mark.parametrize("order", [0, 1, 2])
def test_range_coder_approaches_entropy_for_each_markov_order(order):
    ids = np.random.default_rng(order).integers(0, 2, 300_000).tolist()
    for i in range(2, len(ids)):
        ids[i] = (
            ids[i] + 3 * ids[i - 1] * (order > 0) + 7 * ids[i - 2] * (order > 1)
        ) % 23
    assert 1 < 8 * len(encode_ids(np.array(ids))) / len(ids) < 1.6


def test_token_files_round_trip_in_order_with_independent_checksummed_blocks(
    spark, out
):
    rows = [(900 - i, generate_text(i, 3 * i)) for i in range(120)]
    rows += [(-5, "b"), (-5, "a"), *make_edge_case_rows()]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        block_index = rows_of(
            write_token_files(
                with_conflicting_columns(documents(spark, rows)),
                out,
                resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
                0,
                9000,
            )
        )
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1]))
    ids_per_doc = reference_token_ids(
        BYTE_TOKENIZER_FILE, [text for _, text in rows], 0
    )
    starts = np.cumsum([0, *map(len, ids_per_doc)]).tolist()
    expected = [
        (row[0], start, len(token_ids), as_bytes(token_ids))
        for row, start, token_ids in zip(rows, starts, ids_per_doc)
    ]
    assert collect_sorted_tuples(read_token_files(spark, out)) == sorted(
        expected, key=repr
    )

    assert len(block_index) > len({block["file"] for block in block_index}) > 3
    block = next(block for block in block_index if block["position"])
    file = Path(out, block["file"])
    content = bytearray(file.read_bytes())
    doc_ids, *_ = decode_block(bytes(content[block["position"] :][: block["n_bytes"]]))
    assert doc_ids[0].as_py() == block["first_doc_id"]

    # Deliberately flip one bit to trigger a checksum failure.
    content[block["position"] + block["n_bytes"] // 2] ^= 1
    file.write_bytes(content)
    with pytest.raises(PySparkException, match="fails its checksum"):
        read_token_files(spark, out).collect()


def test_empty_input_round_trips_and_existing_output_is_rejected(spark, out):
    write_token_files(
        documents(spark, []), out, resolve_tokenizer_path(BYTE_TOKENIZER_FILE), 0
    )
    assert read_token_files(spark, out).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), out, resolve_tokenizer_path(BYTE_TOKENIZER_FILE), 0
        )


def test_token_file_digests_match_reference_on_sample_corpus(spark, tiny_dir):
    doc_ids, texts = zip(
        *sorted(
            collect_sorted_tuples(
                spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id", "text"
            )
        )
    )
    ids_per_doc = reference_token_ids(BYTE_TOKENIZER_FILE, texts, 0)
    expected = zip(
        doc_ids,
        np.cumsum([0, *map(len, ids_per_doc)]),
        map(len, ids_per_doc),
        map(crc32_of, ids_per_doc),
    )
    assert sorted(collect_sorted_tuples(token_file_digests(spark, tiny_dir))) == list(
        expected
    )
