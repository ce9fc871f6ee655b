"""Tests that token shards round-trip the tokenizer output. All texts are synthetic."""

import os
import random
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationcast.llm import queries, token_encoding, token_shards
from stationcast.llm.token_encoding import TextEncoder
from stationcast.llm.token_shards import Shard, read_documents, write_token_shards
from stationcast.llm.wavelet import WaveletMatrix
from tests.llm.corpora import random_words, table, with_clashing_columns

WORD_BPE, BYTE_BPE = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)


def reference_token_ids(
    texts: list[str | None], path: str = WORD_BPE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def assert_queries_match_array(tokens: np.ndarray, query_tokens: list[int]) -> None:
    matrix = WaveletMatrix(WaveletMatrix.build(tokens))
    positions = np.arange(len(tokens) + 1)
    assert (matrix.decode() == tokens).all() and (
        matrix.access(positions[:-1]) == tokens
    ).all()
    for token in query_tokens:
        indices = np.flatnonzero(tokens == token)
        assert (
            matrix.rank(token, positions) == np.searchsorted(indices, positions)
        ).all()
        assert (
            matrix.select(token, np.arange(matrix.count(token))).tolist()
            == indices.tolist()
        )


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(WORD_BPE, end_id=1, wordwise=True)


@pytest.fixture(scope="module")
def written(spark, encoder, tmp_path_factory):
    """Write many small shards; return the directory and (doc_id, tokens) pairs in write order."""
    rng = random.Random(0)
    shard_dir = str(tmp_path_factory.mktemp("tokens"))
    texts = [" ".join(random_words(rng, rng.randint(0, 90))) for _ in range(300)]
    texts[5:9] = [None, "", "ka ka ka ka", " ".join(random_words(rng, 60_000))]
    rows = [(-(2**63), "first"), *[(7 * n - 50, text) for n, text in enumerate(texts)]]
    rows += [(2**63 - 1, "twice"), (2**63 - 1, "twice"), (None, "no id")]
    documents = with_clashing_columns(table(spark, rng.sample(rows, len(rows))))
    write_token_shards(documents, shard_dir, encoder, shard_tokens=1500)
    ids, texts = zip(*rows)
    return shard_dir, list(zip(ids, reference_token_ids(texts)))


@settings(deadline=None)
@given(st.lists(st.integers(0, 6) | st.sampled_from([255, 65_535, 70_000]), min_size=1))
def test_wavelet_matrix_queries_match_array(tokens):
    assert_queries_match_array(np.array(tokens), [*set(tokens), 9])


@pytest.mark.parametrize("size", [511, 512, 513, 150_000])
def test_wavelet_matrix_queries_across_block_and_chunk_boundaries(size):
    tokens = (np.random.default_rng(size).zipf(1.3, size) % 65_536).astype(np.uint16)
    assert_queries_match_array(tokens, [1, 2, 40, tokens.max()])


def test_wavelet_matrix_size_is_close_to_entropy():
    tokens = np.random.default_rng(0).zipf(1.2, 1_000_000) % 2000
    probs = np.unique(tokens, return_counts=True)[1] / len(tokens)
    bits_per_token = (
        8 * sum(array.nbytes for array in WaveletMatrix.build(tokens)) / len(tokens)
    )
    assert bits_per_token < -1.1 * (probs * np.log2(probs)).sum()


def test_wordwise_encoding_matches_tokenizer_on_cache_overflow(encoder, monkeypatch):
    monkeypatch.setattr(token_encoding, "_REMEMBERED_WORDS", 3000)
    parts = [*"aZs.,'!7 \n\t\x0b\x00\x1c\x85\xa0JİΣß東😀", "'re", "<|endoftext|>"]
    parts += ["\N{EM SPACE}", "\N{COMBINING ACUTE ACCENT}", "\N{COMBINING CARON}"]
    rng = random.Random(0)
    for _ in range(6):
        texts = [
            None,
            *("".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1000)),
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == reference_token_ids(texts)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(BYTE_BPE, end_id=1, wordwise=True)
    ids, _ = TextEncoder(BYTE_BPE, end_id=1).encode(pa.array(["a  b\n c"]))
    assert [ids.tolist()] == reference_token_ids(["a  b\n c"], BYTE_BPE)


def test_invalid_utf8_bytes_become_replacement_characters(encoder):
    # Deliberately corrupted: 0xFF is not valid UTF-8.
    ids, _ = encoder.encode(pa.array([b"a\xff b"]).view(pa.string()))
    assert [ids.tolist()] == reference_token_ids(["a\N{REPLACEMENT CHARACTER} b"])


def test_documents_round_trip_in_id_order(spark, written):
    shard_dir, expected = written
    actual = read_documents(spark, shard_dir).sort("start").collect()
    assert [(row.doc_id, row.tokens) for row in actual] == expected
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]


def test_shards_can_be_memory_mapped_and_verified_without_spark(spark, written):
    shard_dir, expected = written
    manifest = token_shards.read_manifest(spark, shard_dir).sort("start").collect()
    shards = [
        Shard(np.memmap(f"{shard_dir}/shards/{row.file}", mode="r")) for row in manifest
    ]
    assert len(shards) > 16 and all(shard.bounds[-2] < 1500 for shard in shards)
    decoded = np.concatenate([shard.verified().tokens.decode() for shard in shards])
    assert decoded.tolist() == [token for _, tokens in expected for token in tokens]
    corrupted = np.fromfile(f"{shard_dir}/shards/{manifest[0].file}", np.uint8)
    corrupted[-40] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Shard(corrupted).verified()


def test_token_lookup_counts_and_phrase_search_match_full_scan(spark, written):
    shard_dir, expected = written
    stream = [token for _, tokens in expected for token in tokens]
    positions = [(pos,) for pos in [*range(-3, len(stream) + 9, 3), 0, 0, None]]
    actual = token_shards.lookup_tokens(
        table(spark, positions, "position long"), shard_dir
    ).collect()
    assert sorted(actual) == list(enumerate(stream))[::3]

    tokens = [1, 49_000, *stream[:9]]
    range_counts = Counter(stream[777:90_001])
    counts = token_shards.count_tokens(spark, shard_dir, tokens, 777, 90_001).collect()
    assert dict(counts) == {token: range_counts[token] for token in tokens}

    phrases, matches, start = (
        [[1], expected[8][1][:2], stream[:3], stream[20:24], [49_000]],
        [],
        0,
    )
    for doc_id, doc_tokens in expected:
        for phrase_id, phrase in enumerate(phrases):
            offsets = [
                pos
                for pos in range(len(doc_tokens))
                if doc_tokens[pos : pos + len(phrase)] == phrase
            ]
            matches += [(phrase_id, doc_id, pos, start + pos) for pos in offsets]
        start += len(doc_tokens)
    assert Counter(
        token_shards.find_phrases(spark, shard_dir, phrases).collect()
    ) == Counter(matches)


def test_frequencies_and_continuations_match_full_scan(spark, written):
    shard_dir, expected = written
    stream = [token for _, tokens in expected for token in tokens]
    assert dict(token_shards.token_frequencies(spark, shard_dir).collect()) == Counter(
        stream
    )

    phrases = [[1], expected[8][1][:1], expected[8][1][:2], stream[20:23], [49_000]]
    expected_counts = Counter(
        (phrase_id, doc_tokens[end])
        for phrase_id, phrase in enumerate(phrases)
        for _, doc_tokens in expected
        for end in range(len(phrase), len(doc_tokens))
        if doc_tokens[end - len(phrase) : end] == phrase
    )
    actual = token_shards.count_continuations(spark, shard_dir, phrases).collect()
    assert {
        (row.phrase, row.token): row.occurrences for row in actual
    } == expected_counts


@pytest.mark.parametrize("id_ranges", [1 << 16, 3])
def test_documents_are_fetched_by_id(spark, written, monkeypatch, id_ranges):
    monkeypatch.setattr(token_shards, "_ID_RANGES", id_ranges)
    shard_dir = written[0]
    doc_ids = [*range(-64, 3000, 10), 6, -15, -(2**63), 2**63 - 1]
    ids_df = with_clashing_columns(
        table(spark, [(doc_id,) for doc_id in [*doc_ids, None]], "doc_id long")
    )
    actual = token_shards.fetch_documents(ids_df, shard_dir).sort("start").collect()
    all_documents = read_documents(spark, shard_dir).sort("start").collect()
    assert (
        actual == [row for row in all_documents if row.doc_id in doc_ids]
        and len(actual) > 30
    )


@pytest.mark.parametrize(
    ("length", "first", "count"),
    [
        (128, 0, None),
        (5000, 1, None),
        (1, 1400, 300),
        (7, 900, 2),
        (64, 3, 0),
        (64, 10**9, None),
    ],
)
def test_sequences_match_token_stream_slices(spark, written, length, first, count):
    shard_dir, expected = written
    stream = [token for _, tokens in expected for token in tokens]
    slices = list(
        enumerate(stream[pos : pos + length] for pos in range(0, len(stream), length))
    )
    actual = token_shards.read_sequences(
        spark, shard_dir, length, first, count
    ).collect()
    assert sorted(actual) == slices[first:][:count]


@pytest.mark.parametrize("named_files", [10_000, 0])
def test_missing_shard_fails_only_reads_that_need_it(
    spark, written, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr(token_shards, "_NAMED_FILES", named_files)
    (source_dir, expected), shard_dir = written, str(tmp_path / "incomplete")
    stream = [token for _, tokens in expected for token in tokens]
    missing_shard = (
        token_shards.read_manifest(spark, source_dir).sort("start").collect()[3]
    )
    shutil.copytree(
        source_dir, shard_dir, ignore=shutil.ignore_patterns(missing_shard.file)
    )

    counts_df = token_shards.count_tokens(
        spark, shard_dir, [1], end=missing_shard.start
    )
    assert counts_df.collect() == [(1, stream[: missing_shard.start].count(1))]
    assert token_shards.count_tokens(spark, shard_dir, [1], len(stream)).collect() == [
        (1, 0)
    ]
    next_start = missing_shard.start + missing_shard.tokens
    lookup_df = token_shards.lookup_tokens(
        table(spark, [(next_start,)], "position long"), shard_dir
    )
    assert lookup_df.collect() == [(next_start, stream[next_start])]
    input_shards = [path for path in lookup_df.inputFiles() if "/shards/" in path]
    assert len(input_shards) == 1 if named_files else len(input_shards) > 16
    first_doc_df = token_shards.fetch_documents(
        table(spark, expected[:1], "doc_id long"), shard_dir
    )
    assert first_doc_df.select("doc_id", "tokens").collect() == expected[:1]
    with pytest.raises(Exception, match=missing_shard.file):
        read_documents(spark, shard_dir).count()


def test_empty_input_overwrites_existing_shards(spark, encoder, tmp_path):
    assert (
        write_token_shards(table(spark, [(1, None)]), str(tmp_path), encoder)
        .first()
        .tokens
        == 1
    )
    assert write_token_shards(table(spark, []), str(tmp_path), encoder).count() == 0
    assert read_documents(spark, str(tmp_path)).count() == 0
    assert token_shards.token_frequencies(spark, str(tmp_path)).count() == 0
    assert (
        token_shards.fetch_documents(table(spark, [(1, None)]), str(tmp_path)).count()
        == 0
    )


def test_query_matches_reference_tokenizer(spark, fleet_dir):
    documents = pq.read_table(f"{fleet_dir}/documents.parquet").sort_by("doc_id")
    expected, start = [], 0
    for doc_id, ids in zip(
        documents["doc_id"].to_pylist(),
        reference_token_ids(documents["text"].to_pylist()),
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(queries.tokenised_documents(spark, fleet_dir).collect()) == expected
