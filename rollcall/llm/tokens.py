"""Token counts under a unigram vocabulary, by dynamic programming over a trie of words."""

from __future__ import annotations

import math
from array import array

from pyspark.sql import DataFrame

from rollcall.llm.common import per_text

#: Stands for the space before a word in the vocabulary's pieces.
SPACE = "▁"


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probabilities of a SentencePiece vocabulary's pieces, by Zipf's law from their order in it.

    The order is that of the stored scores, so files of both kinds (unigram and
    byte-pair) can be used. Byte and control pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / rank for rank in range(1, len(ids) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(ids, 1)}


class PrefixTrie:
    """Best segmentations of words. Words with a common prefix share its forward scores.

    Each node stands for a prefix and keeps the score and the token count of its
    best segmentation (of equal scores, the one with fewer tokens). The count at
    a word's last node is the word's. A character outside the vocabulary costs
    one token for each of its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float], max_nodes: int = 1_000_000):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 1.0
        self.max_nodes = max_nodes
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}  # a node and a character, as one number, to the next node
        self.best, self.tokens = array("d", [0.0]), array("l", [0])
        self.counts: dict[str, int] = {}

    def insert(self, word: str) -> int:
        """The number of tokens of ``word``."""
        path = [0]
        for i, char in enumerate(word):
            edge = path[i] << 21 | ord(char)
            node = self.children.get(edge)
            if node is None:
                node = self.children[edge] = len(self.best)
                score, count = self._forward(word, i + 1, path)
                self.best.append(score)
                self.tokens.append(count)
            path.append(node)
        self.counts[word] = count = self.tokens[path[-1]]
        return count

    def _forward(self, word: str, end: int, path: list[int]) -> tuple[float, int]:
        best, tokens, scores = self.best, self.tokens, self.scores
        n_bytes = len(word[end - 1].encode("utf-8", "surrogatepass"))
        top, fewest = best[path[end - 1]] + n_bytes * self.byte_score, tokens[path[end - 1]] + n_bytes
        for start in range(max(0, end - self.longest), end):
            piece = scores.get(word[start:end])
            if piece is not None:
                score, count = best[path[start]] + piece, tokens[path[start]] + 1
                if score > top or (score == top and count < fewest):
                    top, fewest = score, count
        return top, fewest

    def count(self, words: list[str]) -> int:
        counts = self.counts
        total = 0
        for word in words:
            n = counts.get(word)
            if n is None:
                if len(self.best) > self.max_nodes:  # bounds memory; the counts stay the same
                    self.clear()
                    counts = self.counts
                n = self.insert(word)
            total += n
        return total


def token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Words and tokens of every document: ``doc_id, n_words, n_tokens``.

    A word is a run of characters other than white space; it is segmented together
    with the space before it. A NULL or empty text has no words and no tokens.
    Each task keeps one trie for all of its texts.
    """
    tries: list[PrefixTrie] = []

    def measure(texts: list[str]):
        if not tries:
            tries.append(PrefixTrie(scores))
        n_words, n_tokens = [], []
        for text in texts:
            words = text.split()
            n_words.append(len(words))
            n_tokens.append(tries[0].count([SPACE + w for w in words]))
        return n_words, n_tokens

    return per_text(docs, measure, {"n_words": "long", "n_tokens": "long"})
