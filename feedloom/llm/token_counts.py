"""Token counts that follow edits without encoding a document again.

A document is cut into pre-tokens, which a byte-pair tokenizer encodes one by
one, and runs of them become the leaves of a tree of sums: characters, to find
the place of an edit, and tokens. An edit re-encodes the leaves it touches and
a few characters before them, until a new pre-token ends where an old leaf
does; from there on nothing can have changed. The leaves are stored with the
document, so the next edits start from them.
"""

from __future__ import annotations

import base64
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the vocabulary splits text into pre-tokens; no part looks back.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
CONTEXT = 3  # characters after a pre-token that can decide where it ends
LEAF_CHARS = 256
MOST_PARTS = 4  # leaves' worth of text that an edit may leave in one leaf
CACHED = 1_000_000
LEAVES = "array<struct<chars:int,tokens:int>>"
EDITS = "array<struct<start:int,removed:int,inserted:string>>"


class TokenCounts(dict):
    """Number of tokens of each pre-token, from a file of ranked byte strings."""

    def __init__(self, ranks: str):
        import tiktoken

        super().__init__()
        table = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED:
            self.clear()
        self[piece] = n = len(self.encoding.encode_ordinary(piece))
        return n


class SumTree:
    """Characters and tokens of a document's leaves, with their sums over subtrees."""

    def __init__(self, leaves: list[tuple[int, int]]):
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, (chars, tokens) in enumerate(leaves, self.width):
            self.chars[i], self.tokens[i] = chars, tokens
        for i in range(self.width - 1, 0, -1):
            self._add(i)

    def _add(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts; past the end, the last place."""
        i, start = 1, 0
        while i < self.width:
            i *= 2
            if at - start >= self.chars[i]:
                start += self.chars[i]
                i += 1
        return i - self.width, start

    def set(self, leaf: int, chars: int, tokens: int) -> None:
        i = leaf + self.width
        self.chars[i], self.tokens[i] = chars, tokens
        while i := i // 2:
            self._add(i)

    def leaves(self) -> list[tuple[int, int]]:
        return [(c, t) for c, t in zip(self.chars[self.width :], self.tokens[self.width :], strict=True) if c]

    def edit(self, text: str, start: int, removed: int, inserted: str, counts: TokenCounts) -> tuple[str, int]:
        """Replace characters; returns the new text and how many characters were encoded."""
        new = text[:start] + inserted + text[start + removed :]
        leaf, begin = self.find(max(0, start - CONTEXT))
        last, shift, changed = leaf, len(inserted) - removed, start + len(inserted)
        old_end = begin + self.chars[leaf + self.width]
        at, parts, chars, tokens = begin, [], 0, 0
        while at < len(new):
            while old_end + shift < max(at, changed) and last + 1 < self.width:
                last += 1
                old_end += self.chars[last + self.width]
            if at == old_end + shift and at >= changed and at > begin:
                break
            piece = SPLIT.match(new, at)[0]
            tokens += counts[piece]
            chars += len(piece)
            at += len(piece)
            if chars >= LEAF_CHARS:
                parts.append((chars, tokens))
                chars = tokens = 0
        parts.append((chars, tokens))
        stop = self.width if at == len(new) else last + 1
        if len(parts) > MOST_PARTS:  # a long stretch is new: give it leaves of its own
            old = list(zip(self.chars[self.width :], self.tokens[self.width :], strict=True))
            self.__init__([x for x in [*old[:leaf], *parts, *old[stop:]] if x[0]])
            return new, at - begin
        for i in range(leaf + 1, stop):
            if self.chars[i + self.width]:
                self.set(i, 0, 0)
        self.set(leaf, at - begin, sum(n for _, n in parts))
        return new, at - begin


def read_leaves(text: str, counts: TokenCounts) -> list[tuple[int, int]]:
    """Leaves of whole pre-tokens with at least ``LEAF_CHARS`` characters, but for the last."""
    out, chars, tokens = [], 0, 0
    for piece in SPLIT.findall(text):
        chars += len(piece)
        tokens += counts[piece]
        if chars >= LEAF_CHARS:
            out.append((chars, tokens))
            chars = tokens = 0
    return [*out, (chars, tokens)] if chars else out


def count_tokens(documents: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``leaves`` to every row, from its whole text.

    Null and empty texts have no tokens and no leaves. Columns of these names
    are replaced; all others are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(ranks_file).read_text())
    kept = documents.drop("n_tokens", "leaves")
    at = kept.columns.index(text)
    schema = T.StructType([*kept.schema.fields, *T._parse_datatype_string(f"n_tokens long, leaves {LEAVES}").fields])

    def count(batches):
        counts = TokenCounts(shared.value)
        for batch in batches:
            leaves = [read_leaves(t.as_py() or "", counts) for t in batch.column(at)]
            yield _with(batch.columns, schema, [sum(n for _, n in x) for x in leaves], leaves)

    return kept.mapInArrow(count, schema)


def _with(columns: list, schema: T.StructType, n_tokens: list, leaves: list) -> pa.RecordBatch:
    kind = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))
    rows = [[{"chars": c, "tokens": t} for c, t in x] for x in leaves]
    return pa.RecordBatch.from_arrays([*columns, pa.array(n_tokens, pa.int64()), pa.array(rows, kind)], schema.names)


def apply_edits(counted: DataFrame, ranks_file: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """Apply each row's edits to its text, and bring its count and leaves up to date.

    ``edits`` holds, per row, ``start`` and ``removed`` in characters of the
    text as it is before all of them, and the ``inserted`` text. Edits apply
    from the last to the first (of equal starts, the later listed first);
    what reaches past the text or into a later edit is cut off there. Null
    edits, starts and texts to insert count as none, 0 and empty. Adds
    ``n_encoded``, the characters that were encoded anew, and drops ``edits``.
    """
    shared = counted.sparkSession.sparkContext.broadcast(Path(ranks_file).read_text())
    kept = counted.drop("n_tokens", "leaves", "n_encoded", edits)
    rows = kept.columns
    ordered = counted.select(*[F.col(c) for c in rows], F.col("leaves"), F.col(edits).cast(EDITS).alias("edits"))
    at = rows.index(text)
    schema = T.StructType([*kept.schema.fields, *T._parse_datatype_string(f"n_encoded long, n_tokens long, leaves {LEAVES}").fields])

    def update(batches):
        counts = TokenCounts(shared.value)
        for batch in batches:
            texts, encoded, totals, leaves = [], [], [], []
            for old, kept_leaves, changes in zip(batch.column(at), batch.column(len(rows)), batch.column(len(rows) + 1), strict=True):
                new, n = old.as_py(), 0
                tree = SumTree([(x["chars"], x["tokens"]) for x in kept_leaves.as_py() or ()])
                limit = len(new or "")
                todo = [(min(max(e["start"] or 0, 0), limit), max(e["removed"] or 0, 0), e["inserted"] or "") for e in changes.as_py() or () if e]
                for start, removed, inserted in sorted(todo, key=lambda e: e[0])[::-1]:
                    new, more = tree.edit(new or "", start, min(removed, limit - start), inserted, counts)
                    n, limit = n + more, start
                texts.append(new)
                encoded.append(n)
                totals.append(tree.tokens[1])
                leaves.append(tree.leaves())
            columns = [*batch.columns[:at], pa.array(texts, batch.column(at).type), *batch.columns[at + 1 : len(rows)], pa.array(encoded, pa.int64())]
            yield _with(columns, schema, totals, leaves)

    return ordered.mapInArrow(update, schema)
