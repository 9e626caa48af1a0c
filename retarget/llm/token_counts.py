"""Token counts of documents that are kept up to date through edits.

A document's pre-tokens (the pieces that a byte-pair encoder treats one by one) lie in
leaves of a segment tree, whose nodes hold the characters and tokens below them.  An edit
re-encodes the leaves that it touches, with one character of context, up to the next
leaf that still starts at a border of pre-tokens, and updates the sums above."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retarget.llm.words import chunks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 64
TREE = "struct<chars: array<int>, tokens: array<int>>"


class Encoder:
    """Token numbers of pre-tokens, from a file of tiktoken ranks.  Counts of recent
    pre-tokens are remembered."""

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                                          mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def count(self, pieces: list[str]) -> int:
        known, total = self.known, 0
        for piece in pieces:
            n = known.get(piece)
            if n is None:
                if len(known) > 500_000:
                    known.clear()
                n = known[piece] = len(self.encoding.encode_ordinary(piece))
            total += n
        return total


class TokenTree:
    """Characters and tokens of a text by leaves of about ``LEAF`` pre-tokens.  Node 1 is the
    root, the children of node k are 2k and 2k + 1, the second half of each list is the leaves."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, encoder: Encoder) -> TokenTree:
        pieces = encoder.pattern.findall(text)
        leaves = [pieces[i:i + LEAF] for i in range(0, len(pieces), LEAF)]
        width = 1 << max(0, len(leaves) - 1).bit_length()
        pad = [0] * (width - len(leaves))
        tree = cls([0] * width + [sum(map(len, leaf)) for leaf in leaves] + pad,
                   [0] * width + [encoder.count(leaf) for leaf in leaves] + pad)
        for node in range(width - 1, 0, -1):
            tree._add(node)
        return tree

    def _add(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place`` and its first character."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if place - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, removed: int, added: str, encoder: Encoder) -> tuple[str, int]:
        """Replace ``removed`` characters of ``text`` at ``start``; return the new text and the
        number of characters encoded anew.  Places beyond the text mean its end."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        new = text[:start] + added + text[end:]
        grown = len(new) - len(text)
        # A pre-token may depend on the character after it, so that one must be unchanged.
        first, at = self.leaf_at(max(start - 1, 0))
        # What follows white space or an apostrophe decides where the pre-token of these ends.
        while at and (text[at - 1].isspace() or text[at - 1] == "'"):
            first, at = self.leaf_at(at - 1)
        last, border = first, at + self.chars[first]
        pieces, place = [], at
        for match in encoder.pattern.finditer(new, at):
            while border + grown < match.start() or border <= end and border < len(text):
                last += 1
                border += self.chars[last]
            if match.start() == border + grown and border > end:
                break
            pieces.append(match[0])
            place = match.end()
        else:
            last = len(self.chars) - 1
        if len(pieces) > 8 * LEAF:
            fresh = TokenTree.of(new, encoder)
            self.chars, self.tokens = fresh.chars, fresh.tokens
            return new, len(new)
        touched = range(first, last + 1)
        for node in touched:
            self.chars[node] = self.tokens[node] = 0
        self.chars[first], self.tokens[first] = place - at, encoder.count(pieces)
        above = {node // 2 for node in touched}
        while above - {0}:
            for node in above:
                self._add(node)
            above = {node // 2 for node in above if node > 1}
        return new, place - at


def _tokenizer(spark, path: str) -> str:
    """Send the rank file to every task; its name there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def _encoder(name: str) -> Encoder:
    with open(SparkFiles.get(name), "rb") as file:
        return Encoder(file.read())


def count_tokens(docs: DataFrame, ranks: str, text_column: str = "text", name: str = "token_tree") -> DataFrame:
    """``docs`` with the tree of each text in the column ``name`` (null: of an empty text).
    The root, ``tokens[1]``, is the token count.  ``ranks`` is the path of a tiktoken rank file."""
    file = _tokenizer(docs.sparkSession, ranks)
    names = [c for c in docs.columns if c != name]
    schema = docs.select(names).withColumn(name, F.lit(None).cast(TREE)).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        for batch in batches:
            for part in chunks(batch, text_column):
                trees = [TokenTree.of(text.as_py() or "", encoder) for text in part.column(text_column)]
                yield pa.RecordBatch.from_arrays([*part.columns, _column(trees)], [*names, name])

    return docs.select(names).mapInArrow(count, schema)


def _column(trees: list[TokenTree]) -> pa.Array:
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array([t.chars for t in trees], kind), pa.array([t.tokens for t in trees], kind)],
                                      ["chars", "tokens"])


def apply_edits(docs: DataFrame, ranks: str, edits_column: str = "edits", text_column: str = "text",
                name: str = "token_tree") -> DataFrame:
    """``docs`` with the edits of each row applied in turn to its text and token tree, and
    ``reencoded``, the characters that were encoded again.

    ``edits_column`` is an array of ``struct<start int, removed int, added string>``; null or
    empty arrays change nothing, nulls within an edit count as 0 and an empty string."""
    file = _tokenizer(docs.sparkSession, ranks)
    names = [c for c in docs.columns if c != "reencoded"]
    schema = docs.select(names).withColumn("reencoded", F.lit(None).cast("long")).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        for batch in batches:
            for part in chunks(batch, text_column):
                texts, trees, counts = [], [], []
                for text, tree, edits in zip(*(part.column(c).to_pylist() for c in (text_column, name, edits_column)),
                                             strict=True):
                    tree, encoded = TokenTree(tree["chars"], tree["tokens"]), 0
                    for edit in edits or ():
                        text, n = tree.edit(text or "", edit["start"] or 0, edit["removed"] or 0, edit["added"] or "", encoder)
                        encoded += n
                    texts.append(text), trees.append(tree), counts.append(encoded)
                changed = {text_column: pa.array(texts, pa.string()), name: _column(trees)}
                yield pa.RecordBatch.from_arrays(
                    [*(changed.get(c, part.column(c)) for c in names), pa.array(counts, pa.int64())], [*names, "reencoded"])

    return docs.select(names).mapInArrow(apply, schema)
