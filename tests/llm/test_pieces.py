"""Test word-by-word tokenization against SentencePiece's encoding of whole texts."""

import hashlib
import random
import struct

import pytest

from playtally.llm import jobs, pieces
from tests.llm.corpora import by_id, create_documents_df, generate_mixed_texts


@pytest.fixture(scope="module")
def piece_model():
    return jobs.load_default_piece_model()


def reference_token_ids(model, text):
    return model.processor.encode(text or "", add_bos=True, add_eos=True)


def test_token_ids_and_decoded_texts_match_sentencepiece(spark, piece_model):
    rng, texts = random.Random(11), generate_mixed_texts()
    fragments = [
        " ",
        " ",
        " " * 7,
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "a",
        "});",
        "é",
        "語",
        "🦉",
        "12",
    ]
    texts |= {10_000 + i: "".join(rng.choices(fragments, k=i % 40)) for i in range(500)}
    encoded_df = pieces.encode(
        create_documents_df(spark, texts), piece_model, block_bytes=20_000
    )
    actual = by_id(encoded_df.withColumn("decoded", pieces.decode("ids", piece_model)))
    expected = {
        doc_id: reference_token_ids(piece_model, text) for doc_id, text in texts.items()
    }
    decode = piece_model.processor.decode
    assert actual == {
        doc_id: (doc_id, len(ids), ids, decode(ids)) for doc_id, ids in expected.items()
    }


def test_encodes_duplicate_rows_and_blocks_without_words(spark, piece_model):
    duplicates_df = create_documents_df(
        spark, [(1, "same text"), (1, "same text"), (None, "no id")], partitions=1
    )
    blank_df = create_documents_df(spark, {2: None, 3: ""}, partitions=1)
    docs = duplicates_df.union(duplicates_df).union(blank_df)
    expected = [
        (row.doc_id, reference_token_ids(piece_model, row.text))
        for row in docs.collect()
    ]
    actual = map(
        tuple,
        pieces.encode(docs, piece_model, block_bytes=1).drop("n_tokens").collect(),
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_round_trip_job_matches_sentencepiece_on_sample_documents(
    spark, sample_dir, piece_model
):
    actual = by_id(jobs.piece_round_trip(spark, sample_dir))
    for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        ids = reference_token_ids(piece_model, row.text)
        assert actual[row.doc_id][1:] == (
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(piece_model.processor.decode(ids).encode()).hexdigest(),
        )


def test_rejects_model_with_pieces_spanning_word_boundaries(piece_model, tmp_path):
    # Patch the vocabulary so that a piece spans a word boundary.
    patched_proto = piece_model.proto.replace("▁because".encode(), "be▁cause".encode())
    (tmp_path / "model").write_bytes(patched_proto)
    with pytest.raises(ValueError, match="word"):
        pieces.PieceModel.load(tmp_path / "model")
