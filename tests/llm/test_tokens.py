import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tidemark.llm.byte_pair import PATTERN, decode_ids, decode_stream, encode_texts, read_ranks
from tidemark.llm.packing import Rounds, pack
from tidemark.llm.pieces import tokenizer_file
from tidemark.llm.token_counts import TokenCounter, count_tokens

SCHEMA = "doc_id long, text string, source string, ids string"
RANKS, VOCABULARY = "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [None, "", " ", "  two  spaces ", "\n\n a\tb \n", "it's we'll  'S", "x" * 3000, " é中文 🙂🙂\x1c a  b", "<|endoftext|> <0x41>", "1234 5.6%"]
    letters = "abcdeinorst  \n'.,é中9🙂"
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(300))) for _ in range(150)]
    texts += ["the same " * 40_000]
    return [(i, t, rng.choice(["a", "b", None]), "x") for i, t in enumerate(texts)] + [(None, "no number", "a", None), (3, texts[3], "a", "x")]


def library():
    with open(tokenizer_file(RANKS), "rb") as file:
        return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(file.read()), special_tokens={})


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = decode_ids(encode_texts(docs, tokenizer_file(RANKS)), tokenizer_file(RANKS)).collect()
    want = library()
    assert [(r.doc_id, list(r.ids), r.text) for r in got] == [(d, want.encode_ordinary(t or ""), t or "") for d, t, _, _ in rows]


def test_a_character_split_between_steps_is_decoded_whole():
    with open(tokenizer_file(RANKS), "rb") as file:
        tokens = {i: t for t, i in read_ranks(file.read()).items()}
    ids = library().encode_ordinary("🙂 中文 ê")
    assert "".join(decode_stream((np.array([i]) for i in ids), tokens)) == "🙂 中文 ê"


def test_counts_equal_the_unigram_library(spark, rows):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(VOCABULARY))
    vocabulary = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    tokenizer = Tokenizer(Unigram(vocabulary, unk_id=0, byte_fallback=True))
    got = {r.doc_id: r.n_tokens for r in count_tokens(spark.createDataFrame(rows, SCHEMA), tokenizer_file(VOCABULARY)).collect()}
    for doc, text, _, _ in rows:
        if text and len(text) < 5000 and "<0x" not in text:  # the library reads names of bytes in a text as bytes
            assert got[doc] == len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids), text
    assert got[0] == got[1] == 0


def test_equal_scores_keep_the_longest_last_piece():
    assert TokenCounter({"a": -1.0, "aa": -2.0, "aaa": -3.0}).count("aaa") == 1
    assert TokenCounter({"a": -1.0, "b": -1.0, "ab": -2.5}).count("abé") == 4  # two letters, two bytes


@pytest.mark.parametrize("weights", [None, {"a": 3.0, None: 0.5}])
def test_packing_is_exact_and_keeps_the_mix(spark, rows, weights):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    window = 64
    pieces = pack(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer_file("byte_bpe_50k.tiktoken"), window, weights).collect()
    want = sorted(str(tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for d, t, _, _ in rows if d not in (None, 3))
    docs, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<i4").tolist()
        assert len(ids) == p.length > 0
        docs.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sorted(str([i for _, ids, _ in sorted(x) for i in ids]) for d, x in docs.items() if d not in (None, 3)) == want
    for number, own in sequences.items():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at == window or number == max(sequences)
    assert sorted(sequences) == list(range(len(sequences)))


def test_rounds_equal_a_plain_loop_over_the_queues():
    rng = random.Random(8)
    for _ in range(60):
        sizes = [rng.choice([0, 1, 2, 7, rng.randrange(1, 90)]) for _ in range(rng.randrange(1, 6))]
        given, want = [0] * len(sizes), [[0] * len(sizes)]
        for _ in range(sum(sizes)):  # each token comes from the queue that is owed one for the longest time
            k = min((k for k, n in enumerate(sizes) if given[k] < n), key=lambda k: (given[k] + 0.5) / sizes[k])
            given[k] += 1
            want.append([*given])
        assert Rounds(sizes)(np.arange(sum(sizes) + 1)).tolist() == want


def test_every_window_has_the_target_shares():
    given = np.diff(Rounds([5000, 2500, 2499, 1])(np.arange(0, 101) * 100), axis=0)
    assert given.sum(1).tolist() == [100] * 100 and given.sum(0).tolist() == [5000, 2500, 2499, 1]
    assert (abs(given - np.array([50, 25, 25, 0])) <= 1).all()
    weighted = np.diff(Rounds([500, 5000], [1.0, 1.0])(np.arange(0, 56) * 100), axis=0)
    assert weighted[:9].tolist() == [[50, 50]] * 9 and weighted[-1].tolist() == [0, 100]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert pack(docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect() == []
    assert count_tokens(docs, tokenizer_file(VOCABULARY)).collect() == encode_texts(docs, tokenizer_file(RANKS)).collect() == []
