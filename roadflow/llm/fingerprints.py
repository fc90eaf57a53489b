"""Document fingerprints as threshold-scaled sketches.

A fingerprint holds the hashes of a document's distinct five-word shingles that
lie below a fixed threshold, half of all.  Its length follows that of the
document, and whether a hash is kept depends on its shingle alone, so a text can
be looked for in a far longer one.  Fingerprints of two texts merge into that of
both by `merge_sketches`.

A text with n shingles has no hash below the threshold once in 2^n.  It then
keeps its smallest hash, which finds equal texts but not longer ones that hold
it: of texts of 14 words that is one in a thousand.

Everything here is made of SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Hashes are spread evenly over all 64-bit numbers, so half of them are negative.
THRESHOLD = 0


def _kept(hashes: Column) -> Column:
    """The sorted hashes below the threshold, or the smallest if there are none."""
    ordered = F.sort_array(F.array_distinct(hashes))
    below = F.filter(ordered, lambda h: h < THRESHOLD)
    return F.when(F.size(below) > 0, below).otherwise(F.slice(ordered, 1, 1))


def with_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sorted hashes that stand for a text; without words it is empty.

    A text with fewer than five words has one shingle, all its words.
    """
    w, s = f"{name}_words", f"{name}_shingles"
    words = F.filter(F.split(F.lower(text), r"[ \t\n\x0B\f\r]+"), lambda x: x != "")
    df = df.withColumn(w, F.transform(words, lambda x: F.xxhash64(x)))
    many = F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda i: F.xxhash64(*[F.get(F.col(w), i + k) for k in range(SHINGLE_WORDS)]))
    one = F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn(s, F.when(F.size(w) >= SHINGLE_WORDS, many).otherwise(one))
    return df.withColumn(name, _kept(F.col(s))).drop(w, s)


def merge_sketches(a: Column, b: Column) -> Column:
    """The sketch of two texts together."""
    return _kept(F.array_union(a, b))


def containment(a: Column, b: Column) -> Column:
    """Estimated part of the smaller text's shingles that the other holds, too; of two texts without words 1."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).when(F.size(a) == F.size(b), 1.0).otherwise(0.0)


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal with commas between them."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ",")


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add `next_*` columns of the row with the next smaller key; the last row gets those of the first.

    Rows are dealt out by ranges of the key, so each range finds its own next
    rows, and only the first row of every range is passed on to the one before.
    Null keys come last and equal keys follow `columns`.  These columns may not
    be null.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = df.agg(F.percentile_approx(key, [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    bounds = sorted(set(bounds))
    above = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), lambda b: b >= F.col(key)))
    place = F.when(F.col(key).isNull(), len(bounds) + 1).otherwise(above)
    # The largest key of each range, at most n + 1 of them.
    tops = df.select(key, place.alias("range")).groupBy("range").agg(F.max(key).alias("top")).orderBy("range").collect()
    ranges = [r["range"] for r in tops]
    before = F.create_map(*[F.lit(x) for pair in zip(ranges, ranges[-1:] + ranges[:-1]) for x in pair] or [F.lit(0), F.lit(0)])
    heads = df.where(F.col(key).isin([r["top"] for r in tops if r["top"] is not None]) | F.col(key).isNull())
    heads = heads.groupBy(place.alias("own")).agg(F.min(F.struct(*columns)).alias("head")).select(F.try_element_at(before, F.col("own")).alias("range"), "head")
    ranged = df.withColumn("range", place)
    window = Window.partitionBy("range").orderBy(F.col(key).desc_nulls_last(), *columns)
    led = ranged.withColumns({f"next_{c}": F.lead(c).over(window) for c in columns}).join(heads, "range")
    return led.withColumns({f"next_{c}": F.coalesce(f"next_{c}", f"head.{c}") for c in columns}).drop("range", "head")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited copies, and how alike they are.

    The edited copy of a text ends, for its last third, in the beginning of the
    document with the next smaller id.  Columns: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next.

    A null text counts as empty; a text without words has an empty fingerprint.
    Repeated rows are documents of their own.  An empty table gives an empty
    result.  Columns other than doc_id and text are not read.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Sketches are larger than texts, so they are made after the rows are dealt out.
    rows = with_next(rows, "doc_id", ["text"]).withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring("next_text", F.lit(1), third))
    rows = rows.withColumn("edited", edited)
    for text, name in (("text", "sketch"), ("next_text", "next_sketch"), ("edited", "edited_sketch")):
        rows = with_sketch(rows, text, name)
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       fingerprint(F.col("sketch")).alias("fingerprint"), fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
                       containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                       containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_edits(spark.read.parquet(f"{folder}/documents.parquet"))
