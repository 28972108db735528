"""Personal data in texts, as edits that mask it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# E-mail addresses, phone numbers and long digit strings. The part before an @ is read once, from where
# it begins, so that long words take no longer than their length.
PERSONAL = r"(?<![\w.+-])[\w.+-]++@[\w-]+\.[\w.-]+|\+?\d[\d ()-]{7,}\d"
MARK = "[redacted]"


def with_redactions(docs: DataFrame, text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """Add ``edits_col``, an array of (start, end, text) in code points that replaces each piece of
    personal data with a mark. Null texts have null edits.

    A piece begins where the text before it ends, so splitting by the pattern gives its place.
    """
    found = F.regexp_extract_all(text_col, F.lit(PERSONAL), F.lit(0))
    kept = F.split(text_col, PERSONAL, -1)
    steps = F.aggregate(
        F.arrays_zip(found.alias("found"), F.slice(kept, 1, F.size(found)).alias("kept")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,text:string>>").alias("edits")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["kept"]) + F.length(x["found"])).alias("at"),
            F.concat(done["edits"], F.array(F.struct(
                (done["at"] + F.length(x["kept"])).alias("start"),
                (done["at"] + F.length(x["kept"]) + F.length(x["found"])).alias("end"),
                F.lit(MARK).alias("text")))).alias("edits")))
    return docs.withColumn(edits_col, steps["edits"])
