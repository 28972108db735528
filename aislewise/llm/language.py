"""Language identification that labels spans of mixed-language text.

Every word gets one score per language from its letter trigrams; the scripts of its letters rule
out languages that do not use them. A Viterbi search then picks the best sequence of languages,
where each switch costs a penalty, so a single odd word does not start a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.wordgrid import SCRIPT_NAMES, Grid, chunks, gram_buckets, grid

BUCKET_BITS = 15
SWITCH_PENALTY = 20.0
SCRIPT_SHARE = 0.02
RULED_OUT = -1e4
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """``trigrams``: log-likelihood per hash bucket and language; ``scripts``: 0 where a language
    uses a script and ``RULED_OUT`` where it does not."""
    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of a partition's texts by language; scripts follow the buckets."""
    size = (1 << BUCKET_BITS) + len(SCRIPT_NAMES)
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        rows = pd.DataFrame({"lang": batch.column("lang").to_pylist(),
                             "text": batch.column("text").to_pylist()})
        for lang, texts in rows.groupby("lang").text:
            total = totals.setdefault(lang, np.zeros(size, np.int64))
            for part in chunks(texts):
                g = grid(part)
                letter = g.script > 0
                total[:1 << BUCKET_BITS] += np.bincount(gram_buckets(g.codes, 1, 1, BUCKET_BITS)[letter],
                                                        minlength=1 << BUCKET_BITS)
                total[1 << BUCKET_BITS:] += np.bincount(g.script[letter], minlength=len(SCRIPT_NAMES))
    for lang, total in totals.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen),
                                          pa.array(total[seen])], ["lang", "bucket", "n"])


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn trigram and script statistics of every language from all labelled documents.

    Rows with a null language are left out. Only the counts reach the driver: at most 32,768
    buckets for each language.
    """
    counts = (docs.where(F.col(lang_col).isNotNull())
              .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
              .mapInArrow(_count_letters, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))).toPandas()
    languages = sorted(counts.lang.unique())
    table = np.zeros(((1 << BUCKET_BITS) + len(SCRIPT_NAMES), len(languages)))
    table[counts.bucket, np.searchsorted(languages, counts.lang)] = counts.n
    grams, scripts = table[:1 << BUCKET_BITS], table[1 << BUCKET_BITS:]
    used = max(1, np.count_nonzero(grams.any(axis=1)))
    trigrams = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * used))
    share = scripts / np.maximum(scripts.sum(axis=0), 1)
    # A script that no language uses rules nothing out.
    allowed = (share >= SCRIPT_SHARE) | ~(share >= SCRIPT_SHARE).any(axis=1, keepdims=True)
    return LanguageModel(languages, trigrams.astype(np.float32),
                         np.where(allowed, 0, RULED_OUT).astype(np.float32))


def word_scores(g: Grid, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of every word of the grid in every language."""
    if not len(g.starts):
        return np.zeros((0, len(model.languages)), np.float32)
    per_letter = model.trigrams[gram_buckets(g.codes, 1, 1, BUCKET_BITS)]
    per_letter[g.script == 0] = 0
    scores = np.add.reduceat(per_letter, g.starts, axis=0)
    return scores + model.scripts[np.maximum.reduceat(g.script, g.starts)]


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word in the best sequence, where each switch costs ``penalty``.

    The language with the best total is right throughout if no run of words gains more than half
    the penalty in another one: any path with a switch then loses more than it gains. That is tested
    for all words at once, and only other texts take the step-by-step search.
    Ties go to the language that comes first.
    """
    overall = int(scores.sum(axis=0, dtype=np.float64).argmax())
    gain = np.cumsum(scores - scores[:, [overall]], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
    if ((gain - np.concatenate([np.zeros((1, gain.shape[1])), lowest[:-1]])) <= penalty / 2).all():
        return np.full(len(scores), overall)
    count = scores.shape[1]
    total, back = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(total)
        lead, switch = total.index(top), top - penalty
        came = [k if total[k] >= switch else lead for k in range(count)]
        total = [max(total[k], switch) + row[k] for k in range(count)]
        back.append(came)
    path = [total.index(max(total))]
    for came in reversed(back):
        path.append(came[path[-1]])
    return np.array(path[::-1])


def _label(texts: list[str], model: LanguageModel, penalty: float) -> Iterator[tuple]:
    """Per text: language, score, and the spans as (start, end, language)."""
    g = grid(texts)
    scores = word_scores(g, model)
    letters = g.ends - g.starts
    for k in range(len(texts)):
        first, last = g.first_word[k], g.first_word[k + 1]
        # Vowel signs and accents alone are no letters.
        if first == last or not model.languages or not any(map(str.isalpha, texts[k])):
            yield UNKNOWN, 0.0, []
            continue
        path = best_path(scores[first:last], penalty)
        share = np.bincount(path, letters[first:last], len(model.languages)) / letters[first:last].sum()
        cuts = np.flatnonzero(np.diff(path, prepend=-1))
        begins = g.starts[first + cuts] - g.offsets[k]
        ends = g.ends[first + np.append(cuts[1:], len(path)) - 1] - g.offsets[k]
        yield (model.languages[int(share.argmax())], float(share.max()),
               [{"start": int(b), "end": int(e), "lang": model.languages[path[c]]}
                for b, e, c in zip(begins, ends, cuts)])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label every document: id, ``lang_pred``, ``score`` and ``lang_spans``.

    ``lang_pred`` holds most letters of the text and ``score`` is its share of them. Spans give
    the text's languages in order, in code points with the end exclusive. A text that is null or
    has no letter is ``und`` with score 0 and no spans. Only the text is read.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for part in chunks(batch.column("text").to_pylist())
                     for x in _label(part, model, penalty)]
            langs, scores, spans = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                                     ("lang", pa.string())])))],
                ["id", "lang_pred", "score", "lang_spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(label, f"id {id_type}, lang_pred string, score double, lang_spans "
                                  "array<struct<start:bigint,end:bigint,lang:string>>"
                           ).withColumnRenamed("id", id_col)
