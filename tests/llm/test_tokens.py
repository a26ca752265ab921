"""Tests that encoding, decoding and token counting match the tokenizers library."""

import json
import struct

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sensorweave.llm import bpe, pretokens
from sensorweave.llm.pretokens import PretokenEncoder, load_tokenizer_json
from sensorweave.llm.settings import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from sensorweave.llm.token_counts import (
    count_tokens,
    build_token_count_table,
    lookup_token_counts,
)
from tests.building import table
from tests.comparing import to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)

TOKENIZER_FILES = [TRAINING_TOKENIZER, COUNTING_TOKENIZER]
FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    *"aas'' \n\n1.İ≠̣́ ",
    "'ll",
    "the",
    "a" * 150,
    " " * 150,
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=60
).map("".join)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(None, generate_text(1, 300))] * 2,
    (20, generate_text(2, 30_000)),
    (21, "ab" * 5_001),
]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def encoder(request):
    return PretokenEncoder(load_tokenizer_json(request.param))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_pretokenization_preserves_token_ids(encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encoder.encode_plainly(text).tobytes() for text in texts
    ]


def test_pretokenization_preserves_token_ids_across_unicode_range(encoder):
    characters = [
        chr(code_point)
        for code_point in range(0x10100)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"a{char}1{char}.{char}a{char}  {char}.\n" for char in characters)
    assert (
        encoder.encode(pa.array([text]))[0].as_py()
        == encoder.encode_plainly(text).tobytes()
    )


@settings(deadline=None, database=None)
@given(TEXT_STRATEGY, st.integers(5, 400))
@example("a" * 2001, 300)
@example("abc" * 700 + "'s", 250)
@example("a" + "̣" * 900 + "́", 200)
@example(generate_text(1, 400).replace(" ", ""), 333)
def test_merged_encodings_match_full_text_encoding(encoder, text, leaf_chars):
    encoded_leaves = [
        (leaf, encoder.encode_plainly(leaf))
        for leaf in bpe.split_text(text, leaf_chars)
    ]
    merged_text, ids = bpe.merge_encodings(encoded_leaves, encoder.encode_plainly)
    assert (merged_text, ids.tolist()) == (text, encoder.encode_plainly(text).tolist())


def test_merge_reencodes_only_boundary_windows(encoder):
    windows = []
    encoded_leaves = [
        (leaf, encoder.encode_plainly(leaf))
        for leaf in bpe.split_text(generate_text(1, 10_000), 10_000)
    ]
    bpe.merge_encodings(
        encoded_leaves,
        lambda window: windows.append(window) or encoder.encode_plainly(window),
    )
    assert len(encoded_leaves) == 8
    assert max(map(len, windows)) <= 512


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_full_cache_preserves_token_ids(file, monkeypatch):
    encoder = PretokenEncoder(load_tokenizer_json(file), cache_entries=10)
    monkeypatch.setattr(pretokens, "PIECES_PER_CALL", 7)
    text = generate_text(3, 200)
    assert (
        encoder.encode(pa.array([text]))[0].as_py()
        == encoder.encode_plainly(text).tobytes()
    )


def test_cache_is_bounded_and_retains_frequent_pretokens():
    cache = pretokens.PretokenCache(100)
    cache_misses = []

    def fake_encode(uncached):
        cache_misses.extend(uncached.to_pylist())
        return pa.array(
            [pretoken[::-1] for pretoken in uncached.to_pylist()], pa.binary()
        )

    oversized = b"x" * (pretokens.MAX_CACHED_LENGTH + 1)
    for i in range(300):
        keys = [b"rare%d" % i, b"frequent", oversized]
        assert cache.ids_of(pa.array(keys), fake_encode).to_pylist() == [
            pretoken[::-1] for pretoken in keys
        ]
        assert len(cache) <= 100
    assert (cache_misses.count(b"frequent"), cache_misses.count(oversized)) == (1, 300)


def test_rejects_unsupported_pretokenizer():
    config = json.loads(load_tokenizer_json(COUNTING_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="reach across"):
        PretokenEncoder(json.dumps(config))


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_encodes_and_decodes_edge_case_rows(spark, file):
    tokenizer = PretokenEncoder(load_tokenizer_json(file)).tokenizer
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), decoded))
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    two_step_df = bpe.decode(bpe.encode(docs, file, leaf_chars=1_000), file)
    for result_df in (
        two_step_df,
        bpe.encode(docs, file, leaf_chars=1_000, decoded=True),
    ):
        assert sorted(to_tuples(result_df), key=repr) == sorted(expected, key=repr)


def test_null_and_unknown_ids_decode_to_empty_string(spark):
    encoded_df = table(
        spark,
        "ids binary, text string",
        [(None, "replaced"), (struct.pack("<I", 999_999), None)],
    )
    assert to_tuples(bpe.decode(encoded_df, TRAINING_TOKENIZER).select("text")) == [
        ("",),
        ("",),
    ]


@pytest.mark.parametrize("slots", [1, 1 << 16])
def test_edge_case_token_counts_are_independent_of_table_size(spark, capsys, slots):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    counts_df = count_tokens(
        docs,
        COUNTING_TOKENIZER,
        table=build_token_count_table(docs, COUNTING_TOKENIZER, slots=slots),
    )
    encode = PretokenEncoder(load_tokenizer_json(COUNTING_TOKENIZER)).encode_plainly
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(to_tuples(counts_df), key=repr) == sorted(expected, key=repr)
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_count_table_matches_only_exact_pretokens(spark):
    docs = make_documents(spark, [(1, "the the the, fifteenletters sixteenlettersxx")])
    count_table = build_token_count_table(docs, COUNTING_TOKENIZER)
    keys = [
        b" the",
        b",",
        b" fifteenletters",
        b" the\0",
        b" fifteenlettersx",
        b" sixteenlettersxx",
    ]
    assert lookup_token_counts(count_table, pa.array(keys)).tolist() == [
        1,
        1,
        2,
        -1,
        -1,
        -1,
    ]


def test_count_table_includes_frequent_pretokens_from_end_of_text(spark):
    docs = make_documents(spark, [(1, "start" + " the" * 2_000 + " harbour" * 500)])
    assert (
        lookup_token_counts(
            build_token_count_table(docs, COUNTING_TOKENIZER), pa.array([b" harbour"])
        )[0]
        > 0
    )


def test_summaries_are_bounded_and_merged_across_partitions(spark):
    rows = [
        (n, generate_text(n, 200) + f" {letter}" * 150 + " the" * 100)
        for n, letter in enumerate("abcd")
    ]
    docs = make_documents(spark, rows).repartitionByRange(4, "doc_id")
    assert (
        5
        <= (
            build_token_count_table(docs, COUNTING_TOKENIZER, summary_entries=8)[
                "tokens"
            ]
            > 0
        ).sum()
        <= 4 * 8
    )
    single_slot_table = build_token_count_table(
        docs, COUNTING_TOKENIZER, slots=1, summary_entries=8
    )
    assert lookup_token_counts(
        single_slot_table, pa.array([b" the", b" a"])
    ).tolist() == [1, -1]


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert count_tokens(docs, COUNTING_TOKENIZER).count() == 0
    assert (
        bpe.decode(bpe.encode(docs, TRAINING_TOKENIZER), TRAINING_TOKENIZER).count()
        == 0
    )


def test_all_null_texts_have_zero_counts(spark):
    assert to_tuples(
        count_tokens(make_documents(spark, [(1, None)]), COUNTING_TOKENIZER)
    ) == [(1, 0, 0)]
