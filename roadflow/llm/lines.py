"""Line deduplication up to one edit, by a join on deletion neighbourhoods.

Two lines are within one edit if one is the other with a character left out, or
if both are equal once the character at the same place is left out.  So every
line is given as the hash of itself and of each variant with one character
missing, and equal hashes bring together exactly the lines within one edit.
Each group needs only its earliest line, so no pairs are listed.

Most lines have no neighbour at all.  If two lines are within one edit, their
first or their last halves are equal, so only lines that share a half are
spelled out as variants.

Everything here is made of SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.tables import written

#: Shorter lines count as repeated only if they are equal: among them one edit makes another word.
NEAR_CHARS = 20


def _halves(line: Column, n: Column) -> Column:
    """Hashes of the halves that a line shares with any line within one edit.

    Halves are measured on the shorter of the two lines, which has as many
    characters as this one or one less.
    """
    keys = []
    for m in (n, n - 1):
        half = F.floor(m / 2).cast("int")
        keys.append(F.xxhash64(F.lit(0), m, F.substring(line, F.lit(1), half)))
        keys.append(F.xxhash64(F.lit(1), m, F.substring(line, n - (m - half) + 1, m - half)))
    return F.array(*keys)


def variants(lines: DataFrame) -> DataFrame:
    """Every line (hash, line, at) as rows (hash, at, place, variant): itself at place 0, and without each character.

    A variant's hash is the exclusive or of its characters' hashes with their
    places, so running totals give all variants of a line in one pass.
    """
    chars = lines.select("hash", "at", F.posexplode(F.split("line", "")).alias("i", "c"))
    chars = chars.select("hash", "at", "i", F.xxhash64("c", "i").alias("here"), F.xxhash64("c", F.col("i") - 1).alias("moved"))
    order = Window.partitionBy("hash").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("hash")
    chars = chars.select("hash", "at", "i", "here", F.bit_xor("here").over(order).alias("here_to"), F.bit_xor("moved").over(order).alias("moved_to"),
                         F.bit_xor("moved").over(whole).alias("moved_all"), F.bit_xor("here").over(whole).alias("itself"))
    without = F.col("here_to").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("moved_all")).bitwiseXOR(F.col("moved_to"))
    row = lambda place, variant: F.struct(place.alias("place"), variant.alias("variant"))
    missing = row(F.col("i") + 1, without)
    rows = F.when(F.col("i") == 0, F.array(row(F.col("i"), F.col("itself")), missing)).otherwise(F.array(missing))
    return chars.select("hash", "at", F.inline(rows))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that an earlier line equals or comes within one edit of: doc_id, line_no.

    Lines are ordered by doc_id and number, counted from 0.  Lines without
    anything but blanks never count as repeated.
    """
    split = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    split = split.where(F.trim("line") != "")
    at = F.struct("doc_id", "line_no")
    n = F.length("line")
    hashed = split.select(F.xxhash64("line").alias("hash"), at.alias("at"), F.when(n >= NEAR_CHARS, _halves(F.col("line"), n)).alias("halves"))
    distinct = written(hashed.groupBy("hash").agg(F.min(F.struct("at", "halves")).alias("first"), F.count("*").alias("copies"))
                       .select("hash", "first.*", "copies"), "distinct_lines")

    halves = distinct.select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1")
    near = distinct.join(halves.join(shared, "half").select("hash").distinct(), "hash", "left_semi").select("hash", "at")
    near = written(split.select("doc_id", "line_no", "line").join(near.select("hash", "at", "at.*").hint("merge"), ["doc_id", "line_no"])
                   .where(F.xxhash64("line") == F.col("hash"))  # other rows may repeat the doc_id with another text
                   .groupBy("hash", "at").agg(F.min("line").alias("line")), "lines_with_shared_halves")

    v = variants(near)
    me = F.struct("at", "hash")
    same_place, same_variant = Window.partitionBy("variant", "place"), Window.partitionBy("variant")
    replaced = F.when(F.col("place") > 0, F.min(me).over(same_place))
    shorter = F.when(F.col("place") > 0, F.min(F.when(F.col("place") == 0, me)).over(same_variant))
    longer = F.when(F.col("place") == 0, F.min(F.when(F.col("place") > 0, me)).over(same_variant))
    earliest = v.select("hash", "at", F.least(replaced, shorter, longer).alias("other")).where("other.at < at") \
        .groupBy("hash").agg(F.min("other").alias("other")).select("hash", F.col("other.hash").alias("other_hash"))
    text = near.select("hash", "line")
    close = earliest.join(text, "hash").join(text.select(F.col("hash").alias("other_hash"), F.col("line").alias("other_line")), "other_hash")
    close = close.where(F.levenshtein("line", "other_line", 1) >= 0).select("hash", F.lit(True).alias("is_near"))

    found = distinct.join(close, "hash", "left").where("copies > 1 or is_near").select("hash", F.col("at").alias("first"), "is_near")
    return hashed.select("hash", "at").join(found, "hash").where("is_near or at <> first").select("at.*")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that came before: doc_id, n_lines, n_dropped, text.

    A line goes if an equal line, or for lines of NEAR_CHARS characters and more
    one within a single edit, stands earlier in the same document or in one
    with a smaller doc_id.  Blank lines stay.

    A null text stays null and has no lines.  Rows without a doc_id keep all
    lines and are compared with nothing; of rows that repeat a doc_id all lose
    the lines that any of them must lose.  An empty table gives an empty result.
    Columns other than doc_id and text are not read.
    """
    docs = docs.select("doc_id", "text")
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))  # at most the lines of one document
    rows = docs.join(gone, "doc_id", "left").withColumn("lines", F.split("text", "\n")).withColumn("gone", F.coalesce("gone", F.array().cast("array<int>")))
    numbered = F.transform("lines", lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    rows = rows.withColumn("left", F.when(F.size("gone") == 0, F.col("lines")).otherwise(
        F.transform(F.filter(numbered, lambda x: ~F.array_contains("gone", x["i"])), lambda x: x["line"])))
    n = F.coalesce(F.size("lines"), F.lit(0))
    return rows.select("doc_id", F.greatest(n, F.lit(0)).alias("n_lines"), F.greatest(n - F.size("left"), F.lit(0)).alias("n_dropped"),
                       F.array_join("left", "\n").alias("text"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their repeated lines."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
