"""Finding benchmark items in training documents, edits included.

An item may differ from its copy in a document by a budget of edits. If it is cut into one piece
more than the budget, at least one piece must survive unchanged, so an exact search for all pieces
at once finds every candidate; Myers' bit-parallel edit distance then checks the whole item. Short
items count only as exact copies made of whole words, as others would be chance hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.05
MIN_CHARS = 30
BLOCK_BYTES = 8 << 20
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no blanks between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


def normalise(text: str) -> str:
    """Lower case with every run of white space as one blank."""
    return " ".join(text.lower().split())


def _source_offsets(text: str) -> list[int]:
    """Where each character of the normalised text begins in the text, with the end appended."""
    offsets, blank, end = [], False, 0
    for at, char in enumerate(text):
        if char.isspace():
            blank = bool(offsets)
            continue
        if blank:
            offsets.append(end)
            blank = False
        offsets.extend([at] * len(char.lower()))
        end = at + 1
    return [*offsets, end]


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """The smallest edit distance between ``pattern`` and any substring of ``text``, and the
    first end of such a substring (Myers 1999, with Python's integers as bit vectors)."""
    m = len(pattern)
    ones, top = (1 << m) - 1, 1 << (m - 1)
    places: dict[str, int] = {}
    for k, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << k
    up, down, score, best, at = ones, 0, m, m, 0
    for k, char in enumerate(text, 1):
        same = places.get(char, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        rise = down | ~(horizontal | up) & ones
        fall = up & horizontal
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
            if score < best:
                best, at = score, k
        rise, fall = rise << 1 & ones, fall << 1 & ones
        up = fall | ~(vertical | rise) & ones
        down = rise & vertical
    return best, at


def _inside_word(text: str, at: int) -> bool:
    """Whether the characters before and after the position belong to one word."""
    pair = text[max(0, at - 1):at + 1]
    return 0 < at < len(text) and pair[0].isalnum() and pair[1].isalnum() and not UNSPACED.search(pair)


class ItemSearch:
    """Searches texts for a block of items, each with its own edit budget. Items shorter than
    ``min_chars`` have none and must begin and end with a word of the text."""

    def __init__(self, items: list[tuple], error_rate: float, min_chars: int):
        self.min_chars = min_chars
        self.items = [(key, text, int(len(text) * error_rate) if len(text) >= min_chars else 0)
                      for key, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((n, start))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def __call__(self, text: str) -> list[tuple]:
        """All places of items: (key, start, end, distance), overlapping ones of an item once."""
        found: list[tuple] = []
        if not self.items:
            return found
        done: dict[int, int] = {}
        missed: set[tuple[int, int]] = set()
        for last, (size, owners) in self.automaton.iter(text):
            for n, offset in owners:
                key, item, budget = self.items[n]
                start = last + 1 - size - offset
                # Other pieces of a copy that is already found point into it.
                if start < done.get(n, -budget) or (n, start) in missed:
                    continue
                if len(item) < self.min_chars and (_inside_word(text, start) or _inside_word(text, last + 1)):
                    continue
                if start >= 0 and text.startswith(item, start):
                    place = (key, start, start + len(item), 0)
                else:
                    low = max(0, start - budget)
                    distance, end = best_match(item, text[low:start + len(item) + budget])
                    if distance > budget:
                        missed.add((n, start))
                        continue
                    _, back = best_match(item[::-1], text[low:low + end][::-1])
                    place = (key, low + end - back, low + end, distance)
                found.append(place)
                done[n] = place[2] - budget
        return found


def _searcher(items: list[tuple], error_rate: float, min_chars: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = ItemSearch(items, error_rate, min_chars)
        for batch in batches:
            rows, keys, starts, ends, distances = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                text = text.as_py()
                if not text or not (found := find(normalise(text))):
                    continue
                offsets = _source_offsets(text)
                for key, start, end, distance in found:
                    rows.append(row)
                    keys.append(key)
                    starts.append(offsets[start])
                    ends.append(offsets[end - 1] + 1)
                    distances.append(distance)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(keys, pa.string()),
                 pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(distances, pa.int32())],
                ["id", "item", "start", "end", "distance"])
    return search


def _item_blocks(items: DataFrame, item_col: str, item_text_col: str, block_bytes: int) -> Iterator[list[tuple]]:
    """The normalised items in blocks of about ``block_bytes``, so that no task or driver ever
    holds more of a benchmark than that."""
    usable = items.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).distinct()
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        part = usable.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield sorted(((r.item, text) for r in part if (text := normalise(r.text))),
                     key=lambda x: (x[0] or "", x[1]))


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                         error_rate: float = ERROR_RATE, min_chars: int = MIN_CHARS,
                         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every place where a document holds a benchmark item with few edits.

    Case and white space are ignored. An item may have edits up to ``error_rate`` of its length.
    Returns one row per place: the document's id, the item's id, ``start`` and ``end`` in the
    original text (code points, end exclusive) and the edit ``distance``. Items shorter than
    ``min_chars`` after normalising are found as exact copies made of whole words; an item that is a
    common word is thus found wherever it stands. Null and blank items are never found. Items reach
    the tasks in blocks of about ``block_bytes``, each with a pass of its own over the documents, so a
    larger benchmark takes longer but no more memory. Null and empty documents hold no items; repeated
    rows are reported each time.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    places = None
    for block in _item_blocks(items, item_col, item_text_col, block_bytes):
        found = rows.mapInArrow(_searcher(block, error_rate, min_chars),
                                f"id {id_type}, item string, start long, end long, distance int")
        places = found if places is None else places.union(found)
    return places.select(F.col("id").alias(id_col),
                         F.col("item").cast(items.schema[item_col].dataType).alias(item_col),
                         "start", "end", "distance")


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      error_rate: float = ERROR_RATE, min_chars: int = MIN_CHARS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item as found by
    ``find_benchmark_items``. Each row is judged by its own text, without a shuffle."""
    for block in _item_blocks(items, item_col, item_text_col, block_bytes):
        docs = docs.where(_clean_column(block, error_rate, min_chars)(F.col(text_col)))
    return docs


def _clean_column(block: list[tuple], error_rate: float, min_chars: int):
    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = ItemSearch(block, error_rate, min_chars)
        for texts in batches:
            yield pd.Series([not t or not find(normalise(t)) for t in texts], dtype=bool)

    return clean
