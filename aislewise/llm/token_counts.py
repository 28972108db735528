"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments where the tokenizer's pre-tokens always end, in any script, and a tree
over the segments sums their lengths and token counts. A single pre-token, such as a long run of letters,
is never cut. An edit re-encodes only the segments it touches,
together with a neighbour if the cut between them no longer holds, and updates the sums above.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT = 512
# Where a pre-token ends whatever else the text holds: before blanks, and where letters, digits and marks
# meet. Only an apostrophe may go on into letters, as in 's.
CUT = regex.compile(r"""(?<=\P{White_Space})(?=\p{White_Space}) | (?<=\p{L})(?=\P{L}) | (?<=\p{N})(?=\P{N})
                        | (?<=[^\p{White_Space}\p{L}\p{N}'])(?=[\p{L}\p{N}]) | (?<=')(?=\p{N})""", regex.VERBOSE)


def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-pair encoding from a file of tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PRE_TOKENS, mergeable_ranks=ranks,
                             special_tokens={})


class TokenTree:
    """One document's segments and the sums over them.

    ``lengths`` and ``tokens`` are complete binary trees in one list each: node ``k`` sums nodes
    ``2k`` and ``2k + 1``, and the leaves are the segments, each about ``segment`` characters long.
    """

    def __init__(self, text: str, encoding: tiktoken.Encoding, segment: int = SEGMENT):
        self.encoding = encoding
        self.segments, begin = [], 0
        while found := CUT.search(text, begin + segment):
            self.segments.append(text[begin:found.start()])
            begin = found.start()
        self.segments.append(text[begin:])
        self.size = 1 << (len(self.segments) - 1).bit_length()
        self.lengths, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for k, part in enumerate(self.segments):
            self.lengths[self.size + k] = len(part)
            self.tokens[self.size + k] = len(encoding.encode_ordinary(part))
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _add_up(self, node: int) -> None:
        self.lengths[node] = self.lengths[2 * node] + self.lengths[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _segment_at(self, offset: int) -> tuple[int, int]:
        """The segment that holds a character offset, and where the segment begins."""
        node, begin = 1, 0
        while node < self.size:
            node *= 2
            if offset >= begin + self.lengths[node] and self.lengths[node + 1]:
                begin += self.lengths[node]
                node += 1
        return node - self.size, begin

    def _set(self, k: int, text: str) -> None:
        self.segments[k] = text
        node = self.size + k
        self.lengths[node], self.tokens[node] = len(text), len(self.encoding.encode_ordinary(text))
        while node > 1:
            node //= 2
            self._add_up(node)

    def _beside(self, k: int, step: int) -> int | None:
        """The next segment with text before (``step`` -1) or after (1) segment ``k``."""
        k += step
        while 0 <= k < len(self.segments):
            if self.segments[k]:
                return k
            k += step
        return None

    def replace(self, start: int, end: int, text: str) -> int:
        """Replace characters ``start`` to ``end``; returns how many characters were re-encoded."""
        first, begin = self._segment_at(start)
        last, last_begin = self._segment_at(max(start, end - 1))
        new = self.segments[first][:start - begin] + text + self.segments[last][end - last_begin:]
        while (before := self._beside(first, -1)) is not None and not CUT.match(self.segments[before][-1] + new, 1):
            new, first = self.segments[before] + new, before
        while (after := self._beside(last, 1)) is not None and not CUT.match(new[-1:] + self.segments[after], len(new[-1:])):
            new, last = new + self.segments[after], after
        self._set(first, new)
        for k in range(first + 1, last + 1):
            if self.segments[k]:
                self._set(k, "")
        return len(new)


def count_after_edits(docs: DataFrame, edits_col: str = "edits", id_col: str = "doc_id",
                      text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document before and after its edits.

    ``edits_col`` is an array of (start, end, text): replace the code points from ``start`` up to
    ``end`` of the original text. Edits of a document must not overlap. Returns the id,
    ``n_tokens``, ``n_tokens_after``, ``n_edits`` and ``n_reencoded``, the characters encoded
    again. ``vocabulary`` is the path of a rank file that every worker can read; by default the
    multilingual one in the folder that the environment variable TOKENIZER_DIR names. Null texts
    count as empty, null edits as none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column("text"), batch.column("edits")):
                tree = TokenTree(text.as_py() or "", encoding)
                before, changes, again = tree.total, edits.as_py() or [], 0
                # From the end, so the offsets of earlier edits stay true.
                for edit in sorted(changes, key=lambda e: (e["start"], e["end"]), reverse=True):
                    again += tree.replace(edit["start"], edit["end"], edit["text"] or "")
                rows.append((before, tree.total, len(changes), again))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4))],
                ["id", "n_tokens", "n_tokens_after", "n_edits", "n_reencoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(edits_col).alias("edits"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {id_type}, n_tokens long, n_tokens_after long, n_edits long, "
                                  "n_reencoded long").withColumnRenamed("id", id_col)
