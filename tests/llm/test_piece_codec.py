"""Check that lattice encoding matches SentencePiece token IDs and that decoding round-trips."""

import random
from itertools import product

import pytest

from quirelake.llm import lattice, piece_codec, queries
from quirelake.llm.piece_model import PieceModel
from quirelake.llm.tokens import resolve_tokenizer_path
from tests.llm import corpus
from tests.support import assert_rows, create_df


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path("piece_bpe_32k.model"))


def test_encoding_matches_sentencepiece_and_round_trips(spark, model):
    rng = random.Random(0)
    pieces = list(model.pieces())
    texts = ["".join(rng.choices(pieces[: 30 * 4**n], k=1500)) for n in range(6)]
    alphabets = ("ab ", " \n=-", "ins  .", "е😀")
    texts += ["".join(rng.choices(letters, k=3000)) for letters in alphabets]
    texts += [f"{char * n}x" for char in " =a0\t" for n in range(40)]
    texts += [
        "a" * 100_000,
        f"x{' ' * 700}y",
        "<s> </s> <unk> <0x41> � \U0010ffff",
        "a▁b",
    ]
    rows = [*enumerate(texts), *corpus.EDGE_CASE_ROWS]
    encoded_df = piece_codec.encode(
        corpus.documents(spark, rows), model, block_bytes=50_000
    )
    processor = model.processor()
    expected = [
        (n, processor.encode(text or ""), (text or "").replace("▁", " "))
        for n, text in rows
    ]
    assert_rows(
        encoded_df.select("doc_id", "ids", piece_codec.decode("ids", model)), expected
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(0)
    ngrams = ["".join(letters) for n in (2, 3) for letters in product("abc", repeat=n)]
    vocabulary = [*"abc", *rng.sample(ngrams, 18)]
    pieces = {
        piece: (300 + n, -rng.uniform(1, 9)) for n, piece in enumerate(vocabulary)
    }

    def enumerate_segmentations(word):
        if not word:
            yield 0.0, []
        for piece, (piece_id, score) in pieces.items():
            if word.startswith(piece):
                for suffix_score, ids in enumerate_segmentations(word[len(piece) :]):
                    yield score + suffix_score, [piece_id, *ids]

    words = {"".join(rng.choices("abc", k=rng.randint(1, 8))) for _ in range(200)}
    words_df = create_df(spark, "word string", zip([*words, "aéb"]))
    actual = dict(lattice.segment(words_df, pieces, 3).collect())
    scores = dict(pieces.values())
    assert actual["aéb"] == [300, 3 + 0xC3, 3 + 0xA9, 301]
    for word in words:
        candidates = list(enumerate_segmentations(word))
        assert actual[word] in [ids for _, ids in candidates]
        assert sum(map(scores.get, actual[word])) == pytest.approx(max(candidates)[0])


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    hello_ids = model.processor().encode("Hello")
    cases = [
        (None, None),
        ([], ""),
        ([1, *hello_ids, None, -1, 10**6, 2], "Hello"),
        ([3 + 0xC3], "�"),
    ]
    df = create_df(spark, "ids array<int>, text string", cases)
    assert_rows(df.select("ids", piece_codec.decode("ids", model)), cases)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no documents", "no words"])
def test_empty_input(spark, model, rows):
    assert_rows(
        piece_codec.encode(corpus.documents(spark, rows), model),
        [(1, "", [])] * len(rows),
    )


def test_sentencepiece_ids_query(spark, small_dir, model):
    processor = model.processor()
    encoded = [
        (n, processor.encode(text)) for n, text in corpus.read_documents(small_dir)
    ]
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert_rows(queries.sentencepiece_ids(spark, small_dir), expected)
