"""Token counts of whole texts under a unigram vocabulary, by dynamic programming over a shared trie.

Texts split into pre-tokens (a word with the spaces before it).  Every task
walks the trie of the distinct pre-tokens of its texts depth first, which is
their sorted order.  A node stands for a prefix and holds the score of the
prefix's best segmentation and its number of tokens, so words that share a
prefix share that work.  Only the path to the current node is held, and the
counts of complete pre-tokens, so a word that was seen before costs one
lookup.  No data leaves the task that reads it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from tagspace.llm.text import text_slices

PRE_TOKEN = re.compile(r" *[^ \n]+|\n| +")
SPACE = "▁"
#: Pre-tokens whose counts a task keeps; beyond it they are counted anew, which changes no result.
MAX_KNOWN = 1_000_000


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model file with their unigram log probabilities.

    The file orders pieces by merge rank.  A piece's probability falls with its
    rank by Zipf's law, 1 / (rank + 1), scaled to sum to one.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ordinary = [i for i in range(model.get_piece_size())
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = sorted(ordinary, key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / (rank + 1) for rank in range(len(ranked))))
    return {model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(ranked)}


class SegmentationTrie:
    """Token counts of pre-tokens by their best unigram segmentation.

    Ties take fewer tokens.  A character outside the vocabulary counts as its
    UTF-8 bytes and scores below every piece.
    """

    def __init__(self, pieces: dict[str, float]):
        # Every tail of a piece, so that a search for pieces that end here stops early; 0 marks a tail that is no piece.
        self.tails = {piece[k:]: 0.0 for piece in pieces for k in range(len(piece))} | pieces
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}

    def insert(self, words: set[str]) -> None:
        """Store the counts of new pre-tokens."""
        tail_score = self.tails.get
        score, tokens, last = [0.0], [0], ""
        for word in sorted(words):
            text = word.replace(" ", SPACE)
            shared = 0
            for one, other in zip(text, last):
                if one != other:
                    break
                shared += 1
            del score[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                best, count, start = -math.inf, 0, end - 1
                while start >= 0 and (piece := tail_score(text[start:end])) is not None:
                    if piece:
                        reached = score[start] + piece
                        if reached > best or reached == best and tokens[start] + 1 < count:
                            best, count = reached, tokens[start] + 1
                    start -= 1
                if not count:
                    best, count = score[-1] + self.unknown, tokens[-1] + len(text[end - 1].encode())
                score.append(best)
                tokens.append(count)
            last = text
            self.counts[word] = tokens[-1]


def token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """doc_id, n_pretokens and n_tokens of every row's whole text.

    Null and empty texts have none.  Repeated rows and null doc_ids keep their
    own row; extra columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = SegmentationTrie(vocabulary.value)
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                found = [PRE_TOKEN.findall(" " + text.decode()) if text else [] for text in texts]
                if len(trie.counts) > MAX_KNOWN:
                    trie.counts.clear()
                trie.insert(set(chain.from_iterable(found)).difference(trie.counts))
                tokens = [sum(map(trie.counts.__getitem__, words)) for words in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:start + len(texts)], pa.array(list(map(len, found)), pa.int64()), pa.array(tokens, pa.int64())],
                    names=["doc_id", "n_pretokens", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        count, "doc_id long, n_pretokens long, n_tokens long")
