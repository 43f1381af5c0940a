"""Token counts of byte-level BPE that follow edits without encoding whole texts again.

A text is cut into leaves at places where the tokenizer starts a new token
whatever stands around: a single space between a visible character and a letter.
A tree over the leaves holds the number of tokens below every node.  An edit
re-encodes the leaves that it touches, and those whose cuts stand within two
characters of it; then only the sums above them change.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the published vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = re.compile(r"(?<=\S) (?=[^\W\d_])")
LEAF_CHARS = 512


def load_encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class TokenTree:
    """Leaf lengths in characters, and sums[1] = all tokens, sums[2i] and sums[2i+1] = those of the halves of i."""

    def __init__(self, encoding: tiktoken.Encoding, text: str):
        self.encoding, self.text, self.encoded = encoding, text, 0
        self.chars, counts = self._leaves(text)
        self._build(counts)

    def _leaves(self, text: str) -> tuple[list[int], list[int]]:
        chars, counts, at = [], [], 0
        while at < len(text):
            cut = CUT.search(text, at + LEAF_CHARS)
            end = cut.start() if cut else len(text)
            chars.append(end - at)
            counts.append(len(self.encoding.encode_ordinary(text[at:end])))
            at = end
        self.encoded += len(text)
        return chars, counts

    def _build(self, counts: list[int]) -> None:
        self.width = 1 << max(0, len(counts) - 1).bit_length()
        self.sums = np.zeros(2 * self.width, np.int64)
        self.sums[self.width : self.width + len(counts)] = counts
        level = self.width
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2).sum(axis=1)
            level //= 2

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Put ``replacement`` in place of text[start:end]; places outside the text count as its ends."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        ends = np.cumsum(self.chars, dtype=np.int64)
        first = int(np.searchsorted(ends, max(start - 2, 0), "right"))
        last = int(np.searchsorted(ends, end + 1, "right"))
        first, last = min(first, max(0, len(ends) - 1)), min(last, len(ends) - 1)
        a = int(ends[first - 1]) if first else 0
        b = int(ends[last]) if len(ends) else 0
        chars, counts = self._leaves(self.text[a:start] + replacement + self.text[end:b])
        self.text = self.text[:start] + replacement + self.text[end:]
        if len(counts) == last + 1 - first:
            for i, n in enumerate(counts, self.width + first):
                change = n - int(self.sums[i])
                while i:
                    self.sums[i] += change
                    i //= 2
        else:
            old = self.sums[self.width : self.width + len(self.chars)].tolist()
            self._build(old[:first] + counts + old[last + 1 :])
        self.chars[first : last + 1] = chars

    @property
    def tokens(self) -> int:
        return int(self.sums[1])


def counts_after_edits(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits"
) -> DataFrame:
    """Rows (id_col, n_tokens, n_tokens_after, n_chars, encoded_chars), one per row of ``docs``.

    ``edits_col`` is an array of structs (start, end, replacement) that apply in
    turn, each to the text as the one before left it; NULL means none.
    ``encoded_chars`` tells how much text the edits made the encoder read.  A
    NULL text is empty, and so is a NULL replacement.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column(1), batch.column(2), strict=True):
                tree = TokenTree(encoding, text.as_py() or "")
                before, read = tree.tokens, tree.encoded
                for e in edits.as_py() or []:
                    tree.edit(e["start"], e["end"], e["replacement"] or "")
                rows.append((before, tree.tokens, len(tree.text), tree.encoded - read))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            names = ["id", "n_tokens", "n_tokens_after", "n_chars", "encoded_chars"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens bigint, n_tokens_after bigint, n_chars bigint, encoded_chars bigint"
    return docs.select(F.col(id_col).alias("id"), text_col, edits_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)
