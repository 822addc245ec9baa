"""Number of unigram tokens of each text, without building the tokens.

A unigram tokenizer takes the split of a text with the highest sum of piece scores. For the
count alone it is enough to carry, for each place in the text, the best score up to there and
the number of pieces it took. An Aho-Corasick automaton lists the vocabulary's pieces that end
at each place, the longest first; a later one must be better, not equal, to replace it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import read_documents
from tidemark.llm.pieces import Remembered, in_small_batches, tokenizer_file

SPACE = "▁"  # stands for a space in the vocabulary
UNKNOWN_PENALTY = 10.0
_WORD = re.compile("(?<=[^ ]) ")


class TokenCounter:
    """Counts tokens by the pieces and scores of a vocabulary.

    A character without a piece counts as one token for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        self.found = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.found.add_word(piece, (len(piece), score, 1))
        self.found.make_automaton()
        self.single = {p for p in pieces if len(p) == 1}
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        # No piece spans a space that follows another character, so words can be counted apart.
        self.apart = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.words = Remembered(lambda word: self.count(SPACE + word.replace(" ", SPACE)))

    def count(self, text: str) -> int:
        """Tokens on the best path through a text in which spaces are written as in the vocabulary."""
        steps = self.found.iter(text)
        if not self.single.issuperset(text):
            lone = [(i, (1, self.unknown, len(c.encode()))) for i, c in enumerate(text) if c not in self.single]
            steps = sorted([*steps, *lone], key=lambda x: x[0])
        score, count = [0.0] + [float("-inf")] * len(text), [0] * (len(text) + 1)
        for last, (length, own, tokens) in steps:
            start = last + 1 - length
            if score[start] + own > score[last + 1]:
                score[last + 1], count[last + 1] = score[start] + own, count[start] + tokens
        return count[-1]

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.words.__getitem__, _WORD.split(text) if self.apart else [text]))


@lru_cache(2)
def counter(content: bytes) -> TokenCounter:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return TokenCounter({model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                         if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))})


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id, n_tokens``, one row per row of ``docs``.

    A space goes before the text and spaces belong to the word after them. Null and empty
    texts have 0 tokens. Other columns are ignored; an empty table gives an empty result.
    """
    with open(vocabulary_file, "rb") as file:
        content = file.read()

    def run(batches):
        count = counter(content)
        for batch in in_small_batches(batches):
            counts = [count(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_tokens long")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram tokens in every document, by the 32,000-piece vocabulary."""
    return count_tokens(read_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
