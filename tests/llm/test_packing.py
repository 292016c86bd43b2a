from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktide.llm.packing import DeficitRoundRobin, assemble_sequences, pack
from clicktide.llm.queries import default_tokenizer_file
from clicktide.llm.tokens import Encoder
from tests.llm.corpus import random_text
from tests.support import row_multiset, create_df

SOURCED = "doc_id bigint, text string, source string"
FRAGMENTS = ["It", "'s", "  ", *"a' \n\té\xa0\x85\u2003\x1c字🌱7!\0"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    return [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=14).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    word_bpe = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = ["Two  Words é", ""]
    assert encode_texts(Encoder(word_bpe.to_str()), texts) == [
        word_bpe.encode(t, add_special_tokens=False).ids for t in texts
    ]


@pytest.mark.parametrize("weights", [[1, 1, 1, 1], [5, 1, 2, 0.01], [0.3, 9, 1, 1]])
def test_schedule_matches_deficit_round_robin_simulation(weights):
    totals, window, scale = [700, 90, 0, 41], 16, 4096
    remaining = list(totals)
    deficits = [0] * 4
    stream = []
    while any(remaining):
        active_weight = sum(
            weight for weight, num_tokens in zip(weights, remaining) if num_tokens
        )
        for queue in np.flatnonzero(remaining):
            deficits[queue] += round(weights[queue] / active_weight * window * scale)
            emitted = min(deficits[queue] // scale, remaining[queue])
            deficits[queue], remaining[queue] = (
                deficits[queue] - emitted * scale,
                remaining[queue] - emitted,
            )
            stream += [queue] * emitted

    schedule = DeficitRoundRobin(totals, weights, window)
    for queue in range(4):
        for token_index, position in enumerate(
            np.flatnonzero(np.array(stream) == queue)
        ):
            (queue_offset,), (stream_offset,) = schedule.turns(
                queue, token_index, token_index + 1
            )
            assert stream_offset + token_index - queue_offset == position


def test_packs_each_token_once_without_gaps_for_edge_case_rows(spark, tokenizer):
    rng = random.Random(1)
    rows = [(i, random_text(rng, rng.randint(1, 60)), f"s{i % 5}") for i in range(40)]
    rows += [
        (50, None, "s0"),
        (51, "", None),
        (52, random_text(rng, 20_000), "s1"),
        (None, "no id", "s2"),
        rows[0],
    ]
    documents = create_df(spark, rows, SOURCED).selectExpr(
        "*", "1 AS ids", "2 AS queue", "3 AS offset"
    )
    segments = pack(documents, default_tokenizer_file(), 64, max_queues=3).cache()

    expected = Counter()
    actual = Counter()
    stream = []
    for doc_id, text, _ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(token_ids), *token) for token in enumerate(token_ids)
        )
    for segment in segments.orderBy("sequence_id", "offset").collect():
        token_ids = np.frombuffer(segment.ids, "<u4").tolist()
        assert divmod(len(stream), 64) == (segment.sequence_id, segment.offset)
        assert 0 < len(token_ids) == segment.length <= 64 - segment.offset
        actual.update(
            (segment.doc_id, segment.doc_tokens, *token)
            for token in enumerate(token_ids, segment.start)
        )
        stream += token_ids
    assert actual == expected
    sequences = (
        assemble_sequences(segments, 64, pad_id=-1).orderBy("sequence_id").collect()
    )
    assert [token for row in sequences for token in row.input_ids] == stream + [-1] * (
        -len(stream) % 64
    )


def test_windows_match_source_weights_regardless_of_partitioning(spark):
    rng = random.Random(2)
    weights = {"a": 0.55, "b": 0.34, None: 0.11}
    documents = create_df(
        spark, [(i, random_text(rng, 40), "abc"[i % 3]) for i in range(90)], SOURCED
    )
    segments, repartitioned = (
        pack(documents.repartition(n), default_tokenizer_file(), 50, weights).collect()
        for n in (1, 3)
    )
    assert row_multiset(segments) == row_multiset(repartitioned)
    windows = defaultdict(Counter)
    for segment in segments:
        windows[segment.sequence_id][segment.source] += segment.length
    mixed_windows = [windows[i] for i in range(len(windows)) if windows[i]["a"]][:-1]
    assert len(mixed_windows) > 50
    for source, weight in zip("abc", weights.values()):
        assert all(abs(window[source] - 50 * weight) < 2 for window in mixed_windows)
        assert (
            abs(
                sum(window[source] for window in mixed_windows)
                - 50 * weight * len(mixed_windows)
            )
            < 3
        )


def test_empty_input_returns_no_segments_and_missing_weight_raises(spark):
    assert pack(create_df(spark, [], SOURCED), default_tokenizer_file()).isEmpty()
    with pytest.raises(ValueError, match="no weight"):
        pack(
            create_df(spark, [(1, "x", "b")], SOURCED),
            default_tokenizer_file(),
            weights={"a": 1},
        )
