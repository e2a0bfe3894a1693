"""Token operators against the tokenizer libraries, on texts with unusual white space and characters."""

import io

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from emporion.llm import packing, token_counts, token_files, tokens, unigram
from emporion.llm.tokens import id_memory, read_text, tokenizer_file
from emporion.llm.words import text_blocks

# Made-up texts, some deliberately odd.
TEXTS = [
    "", None, " ", "  ", "a  b\n\n c\t\td  ", "<|endoftext|>x <|endoftext|> <|startoftext|>y", "x y　 z é è à",
    "don't I'll 12345 !!! ÀÉ ΣΑΣ  fin\n", "a" * 500, "😀 👍🏽 日本語 テスト", "é Å ﬃ İ", "\x85 a\x85 b\x1c c\x0b d  e",
    "  lead", "trail  \n ", "the quick brown fox jumps over the lazy dog " * 40,
]


def encoded(memory, texts=TEXTS):
    found = []
    for block in text_blocks(pa.array(texts, pa.string()), 1000):
        ids, bounds = memory.encode(block)
        found += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    return found


def test_ids_equal_the_library():
    vocabulary = read_text(tokenizer_file("byte_bpe_50k.json"))
    library = Tokenizer.from_str(vocabulary)
    assert encoded(id_memory(vocabulary)) == [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_ids_of_joined_chunks_equal_the_library():
    vocabulary = read_text(tokenizer_file("byte_bpe_50k.json"))
    library = Tokenizer.from_str(vocabulary)
    ends = ["é", "ß", "я", "\u00a0", "\u2003", "\u0085", "\u3000", "語", "😀", "", " ", "\n", "!", "9", "<|endoftext|>"]
    texts = [" ".join(f"w{i}{a}" for i in range(k)) + f"{b}\n{a}{b} {b}" for k, a in enumerate(ends) for b in ends]
    assert encoded(id_memory(vocabulary), texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_full_memory_keeps_ids(monkeypatch):
    vocabulary = read_text(tokenizer_file("byte_bpe_50k.json"))
    library = Tokenizer.from_str(vocabulary)
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 50)
    texts = [" ".join(f"word{i * j}" for i in range(60)) for j in range(30)]
    assert encoded(tokens.IdMemory(vocabulary), texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_counts_equal_the_library(spark):
    vocabulary = read_text(tokenizer_file("word_bpe_49k.json"))
    library = Tokenizer.from_str(vocabulary)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").withColumnRenamed("id", "n_tokens_of")
    got = token_counts.count_tokens(docs, vocabulary, "n_tokens_of", "text").collect()
    assert {r.n_tokens_of: r.n_tokens for r in got} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert {r.n_tokens_of: r.n_bytes for r in got} == {i: len((t or "").encode()) for i, t in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory):
    """The public pieces as a unigram model: model type 1, and scores small enough for the library's 32-bit sums."""
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1
    for piece in proto.pieces:
        piece.score = max(piece.score, -40000.0)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


def test_pieces_equal_the_library_and_decode(spark, unigram_model):
    library = sentencepiece.SentencePieceProcessor(model_file=unigram_model)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    got = {r.id: r for r in unigram.encode_pieces(docs, unigram.load_pieces(unigram_model), "id", "text").collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].piece_ids == library.encode(text or ""), text
        assert got[i].round_trip


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_token_file_answers_in_place(monkeypatch, size):
    monkeypatch.setattr(token_files, "BLOCK_BITS", 512)
    ids = np.random.default_rng(3).integers(0, 900, size).astype(np.uint32)
    file = token_files.TokenFile(io.BytesIO(token_files.pack(ids, np.array([5]), np.array([size]))))
    assert file.tokens().tolist() == ids.tolist()
    for place in range(0, size, 97):
        token = int(ids[place])
        assert file.access(place) == token
        assert file.rank(token, place) == np.count_nonzero(ids[:place] == token)
        assert file.select(token, file.rank(token, place)) == place
    assert file.rank(901) == 0 and file.rank(1 << 20) == 0


def test_token_files_keep_order_and_null_keys(spark, tmp_path):
    rows = [(3, "c c"), (None, "n"), (1, None), (2, "b"), (2, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    files = token_files.write_token_files(docs, str(tmp_path), read_text(tokenizer_file("byte_bpe_50k.json")), "doc_id", "text", file_tokens=3)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 2, 2, 3]
    assert [r.n_tokens for r in got] == [2, 1, 2, 2, 3] and [r.start for r in got] == [0, 2, 3, 5, 7]


@pytest.mark.parametrize("lengths", [[1], [5, 20, 3], [16, 32, 1, 7], [40, 9, 9, 9, 2, 2, 30]])
def test_packing_places_each_token_once(lengths):
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    ids = np.random.default_rng(1).integers(1, 50, bounds[-1]).astype(np.uint32)
    pieces = packing.pack(ids, bounds, window=16)
    taken = sorted((d, s + i) for d, s, n, _, _ in pieces for i in range(n))
    assert taken == [(d, i) for d, n in enumerate(lengths) for i in range(n)]
    cells = sorted((q, o + i) for _, _, n, q, o in pieces for i in range(n))
    assert cells == [divmod(i, 16) for i in range(bounds[-1])]


def test_neighbours_share_a_sequence():
    # Three made-up topics, taking turns; each window holds three documents.
    texts = [np.arange(7) + 100 * (i % 3) + 1 for i in range(9)]
    ids, bounds = np.concatenate([np.append(t, 0) for t in texts]).astype(np.uint32), np.arange(10) * 8
    pieces = packing.pack(ids, bounds, window=24)
    for sequence in np.unique(pieces[:, 3]):
        assert len(set(pieces[pieces[:, 3] == sequence, 0] % 3)) == 1


def test_related_documents_meet_across_partitions(spark):
    # Made-up texts: each partition holds one document of every topic.
    topics = "river music engine garden doctor market planet window horse bread paper ocean".split()
    rows = [(100 * part + i, f" {word}" * 20 + " the and of") for part in range(4) for i, word in enumerate(topics)] + [(None, None)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string")
    got = packing.pack_documents(docs, read_text(tokenizer_file("byte_bpe_50k.json")), "doc_id", "text", window=48).collect()
    assert {r.doc_id for r in got} == {i for i, _ in rows}
    assert sum(r.length for r in got) == 48 * 24 + 1
    held = {}
    for r in got:
        if r.doc_id is not None:
            held.setdefault(r.sequence_id, set()).add(r.doc_id % 100)
    assert sum(len(x) == 1 for x in held.values()) >= len(held) / 2
