import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from basketloom.llm import cutting_stock, packing, queries
from basketloom.llm.encoders import Encoder, split_texts, get_tokenizer_path
from basketloom.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    index_rows_by_key,
    documents,
    prose,
    stored,
)
from tests.support import make_dataframe

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\r",
    "\t",
    "a",
    "The",
    "'s",
    ".",
    "é",
    "́",
    " ",
    "▁",
    "　",
    "7",
    "Σ",
    "中",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *[
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 40))
        for seed in range(400)
    ],
]
PIECES_SCHEMA = "doc_id long, start long, length long"


@cache
def library_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def get_sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("part_bytes", [1, 50])
def test_token_counts_match_unsplit_encoding(spark, name, part_bytes):
    assert Encoder(get_tokenizer_path(name)).can_cut
    rows = index_rows_by_key(
        count_tokens(
            documents(spark, TEXTS),
            get_tokenizer_path(name),
            part_bytes,
            batch_bytes=3000,
        )
    )
    for doc_id, text in enumerate(text or "" for text in TEXTS):
        assert rows[doc_id]["n_bytes"] == len(text.encode())
        assert rows[doc_id]["n_tokens"] == len(library_encoder(name)(text))


def test_long_texts_are_split_into_bounded_parts():
    texts = ["short one", "", prose(1, 5000)]
    parts, first_part_indices = split_texts(pa.array(texts), 200)
    assert first_part_indices.tolist()[:3] == [0, 1, 1] and "".join(
        parts.to_pylist()
    ) == "".join(texts)
    assert max(len(part.encode()) for part in parts.to_pylist()) < 220


def test_texts_are_not_split_when_tokens_span_spaces(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({"q": 0, " ": 1, "q ": 2}, [("q", " ")])
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "spanning.json"))
    assert (
        count_tokens(documents(spark, ["q q q "]), str(tmp_path / "spanning.json"), 1)
        .first()
        .n_tokens
        == 3
    )


def test_edge_case_rows_are_counted_and_packed(spark):
    docs = make_edge_case_documents(spark, "n_tokens", "length", "ids", "pieces")
    tokenizer_path = get_tokenizer_path(TOKENIZER_FILES[1])
    token_counts = sorted(
        row.n_tokens for row in count_tokens(docs, tokenizer_path).collect()
    )
    packed_chunks = packing.pack_chunks(
        packing.chunk_documents(docs, tokenizer_path, end_id=1)
    ).collect()
    assert len(token_counts) == 7 and token_counts[0] == 0
    assert sorted(chunk.length - 1 for chunk in packed_chunks) == token_counts
    assert get_sequence_lengths(packed_chunks) == [sum(token_counts) + 7]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_sequences_contain_every_token_exactly_once(unbroadcast, name):
    chunks_df = packing.chunk_documents(
        documents(unbroadcast, TEXTS),
        get_tokenizer_path(name),
        end_id=1,
        sequence_tokens=96,
    )
    packed_df = packing.pack_chunks(chunks_df, sequence_tokens=96, length_classes=40)
    sequences = index_rows_by_key(
        packing.assemble_sequences(packed_df, pad_id=70_000, sequence_tokens=96),
        "sequence_id",
    )
    chunks = packed_df.orderBy("start").collect()
    reconstructed = defaultdict(list)
    for chunk in chunks:
        assert chunk.start == len(reconstructed[chunk.doc_id])
        token_ids = np.frombuffer(sequences[chunk.sequence_id]["ids"], "<u4")
        reconstructed[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert reconstructed == {
        doc_id: [*library_encoder(name)(text or ""), 1]
        for doc_id, text in enumerate(TEXTS)
    }
    assert max(get_sequence_lengths(chunks)) <= 96


def test_power_of_two_length_is_not_padded(spark):
    rows = [(length, 0, length, bytes(4 * length)) for length in (3, 4)]
    packed_df = make_dataframe(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = index_rows_by_key(
        packing.assemble_sequences(packed_df, pad_id=9, sequence_tokens=8),
        "sequence_id",
    )
    assert [np.frombuffer(sequences[n]["ids"], "<u4").tolist() for n in (3, 4)] == [
        [0, 0, 0, 9, 9, 9, 9, 9],
        [0] * 4,
    ]


def test_corpus_is_packed_with_little_padding(spark, data_dir):
    chunks = queries.packed_pieces(spark, data_dir).collect()
    token_ids_by_doc = {
        row["doc_id"]: [*library_encoder(TOKENIZER_FILES[1])(row["text"]), 1]
        for row in stored(data_dir, "documents")
    }
    for chunk in chunks:
        token_ids = np.array(token_ids_by_doc[chunk.doc_id], "<u4")
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(token_ids)
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) <= 2048 and sum(lengths) == sum(
        map(len, token_ids_by_doc.values())
    ) > 0.99 * 2048 * len(lengths)


@pytest.mark.parametrize("classes", [128, 50])
def test_documents_are_split_to_reduce_padding(spark, classes):
    texts = [
        " ".join(str(n % 10) for n in range(length))
        for length in [64] * 40 + [66] * 40 + [127, 200]
    ]
    tokenizer_path = get_tokenizer_path(TOKENIZER_FILES[1])
    options = {"sequence_tokens": 128, "length_classes": classes}
    baseline_chunks = packing.pack_documents(
        documents(spark, texts), tokenizer_path, 1, max_padding=1, **options
    ).collect()
    chunks = packing.pack_documents(
        documents(spark, texts), tokenizer_path, 1, **options
    ).collect()
    reconstructed = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, 4 * chunk.length) == (
            len(reconstructed[chunk.doc_id]),
            len(chunk.ids),
        )
        reconstructed[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert reconstructed == {
        doc_id: [*library_encoder(TOKENIZER_FILES[1])(text), 1]
        for doc_id, text in enumerate(texts)
    }
    assert max(get_sequence_lengths(chunks)) <= 128
    assert (
        len(get_sequence_lengths(chunks)) <= 46
        and len(get_sequence_lengths(baseline_chunks)) == len(baseline_chunks) == 83
    )


def test_only_sizes_with_excess_padding_are_split():
    assert cutting_stock.plan_cuts({300: 1000, 212: 1000}, 512, 0.01) == (
        {},
        {(300, 212): 1000},
    )
    cuts, plan = cutting_stock.plan_cuts({257: 1024, 512: 50}, 512, 0.01)
    assert cuts == {257: (256, 1)} and sum(plan.values()) == 50 + 514


def test_column_generation_beats_first_fit():
    # First-fit decreasing needs 11,000 bins for these items; the optimal packing fills exactly 9,000.
    plan = cutting_stock.plan_patterns({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100)
    assert plan == {(51, 26, 23): 6000, (27, 27, 23, 23): 3000}


@pytest.mark.parametrize("most", [3, 1000, 10**10])
def test_plans_match_demand_and_are_near_lower_bound(most):
    rng = np.random.default_rng(most)
    sizes = np.unique(rng.integers(20, 70, 40))
    demand = rng.integers(1, most + 1, len(sizes))
    plan = cutting_stock.plan_patterns(dict(zip(sizes.tolist(), demand.tolist())), 128)
    packed_counts = Counter()
    for pattern, num_bins in plan.items():
        assert sum(pattern) <= 128
        packed_counts.update(
            {size: count * num_bins for size, count in Counter(pattern).items()}
        )
    assert packed_counts == dict(zip(sizes, demand))
    lower_bound = cutting_stock.solve_relaxation(
        sizes, demand, 128, gap=0, slack=0
    ).lower_bound
    assert lower_bound * (1 - 1e-9) <= sum(plan.values()) <= lower_bound * 1.0002 + 3


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length"):
        packing.pack_chunks(make_dataframe(spark, [(1, 0, length)], PIECES_SCHEMA))
