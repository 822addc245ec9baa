import hashlib
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm.alignment import align_tokens
from tidemark.llm.pieces import tokenizer_file

SCHEMA = "doc_id long, text string, n_a string, block int"
FILES = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    letters = "abcdeinorst   \n\t'.,é中9🙂"
    texts = [None, "", " ", "  two  spaces ", "\n\n a\tb \n", "it's we'll  'S", "x" * 3000, "<|endoftext|> <0x41> <s>", "a ▁ mark", " \x00 　 é ﬁ"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(300))) for _ in range(120)] + ["the same words " * 3000]
    return [*enumerate(texts), (None, "no number"), (3, texts[3])]


def byte_table() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary entry stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def expected(rows):
    """The same figures from the two libraries' own encoding of whole texts, token by token."""
    a_side, b_side = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_side.encode_special_tokens = True
    decoded, counts, documents = byte_table(), Counter(), []
    for doc, text in rows:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        bytes_a = [bytes(decoded[c] for c in a_side.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != b" " + text.encode() or b"".join(bytes_b) != b" " + text.encode():
            documents.append((doc, [], [], [], ""))
            continue
        links, groups, i, j, end_a, end_b, own = [], [], 0, 0, 0, 0, ([], [])
        while i < len(a) or j < len(b):
            if end_a <= end_b and i < len(a):
                own[0].append(a[i])
                end_a, i = end_a + len(bytes_a[i]), i + 1
            else:
                own[1].append(b[j])
                end_b, j = end_b + len(bytes_b[j]), j + 1
            if end_a == end_b:
                links.append((own[0][-1], own[1][-1]))
                groups.append("|".join(",".join(map(str, x)) for x in own))
                own = ([], [])
        counts.update(links)
        documents.append((doc, a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(doc, len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for doc, a, b, links, groups in documents]


def test_alignment_equals_the_libraries_token_by_token(spark, rows):
    docs = spark.createDataFrame([(d, t, "clash", 1) for d, t in rows], SCHEMA).repartition(4)
    got = [tuple(r) for r in align_tokens(docs, *FILES).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_empty_table_and_texts_without_tokens(spark):
    assert align_tokens(spark.createDataFrame([], SCHEMA), *FILES).collect() == []
    docs = spark.createDataFrame([(1, None, None, None), (2, "", None, None)], SCHEMA)
    assert sorted(tuple(r) for r in align_tokens(docs, *FILES).collect()) == [(k, 0, 0, 0, 0, 0, 0, "") for k in (1, 2)]
