"""Removal of lines that many documents share, with DataFrame functions only.

Line keys travel as hashes. They are range-partitioned by hash and sorted by
document and position inside each partition, so that one pass sees every
document's first use of a line. The result per document is a bitmap of the
lines it keeps; text moves only when a bitmap is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherlab.llm.common import ASCII_BLANK, ASCII_UPPER, stored, text_hash

#: A line in a third of all documents is counted in so many separate ranges.
SLICES = 256
WORD_BITS = 64


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    inner = F.btrim(line, F.lit(ASCII_BLANK))
    return F.when(F.octet_length(inner) == F.char_length(inner), F.lower(inner)).otherwise(
        F.translate(inner, ASCII_UPPER, ASCII_UPPER.lower())
    )


def split_lines(text: Column) -> Column:
    """The text's lines; no text counts as one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Which lines each document keeps, for documents that lose any.

    A line found in at least ``min_documents`` documents goes everywhere, or
    with ``keep_first`` everywhere but at its first place by document and
    position. Keys under ``min_chars`` code points always stay. Rows equal in
    ``doc_id`` and text are one document; a NULL ``doc_id`` is an id like any.

    Returns ``doc_id``, ``text_hash`` and ``keep_bits``: an array of 64-bit
    words in which bit ``i % 64`` of word ``i / 64`` is set if line ``i``
    stays; lines beyond the array stay.
    """
    places = docs.select(
        "doc_id", text_hash().alias("text_hash"), F.posexplode(split_lines(F.col("text"))).alias("pos", "line")
    ).select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
    lines = stored(
        places.where(F.char_length("key") >= min_chars).select(
            "doc_id", "text_hash", "pos", F.xxhash64("key").alias("line_hash"), F.hash("key").alias("line_check")
        ),
        "lines",
    )
    line, place = ["line_hash", "line_check"], ["doc_id", "text_hash", "pos"]
    dealt = (
        lines.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SLICES)))
        .repartitionByRange(*line, "slice")
        .sortWithinPartitions(*line, "slice", *place)
    )
    document = F.struct("doc_id", "text_hash")
    in_order = Window.partitionBy(*line, "slice").orderBy(*place)
    first_uses = dealt.withColumn("before", F.lag(document).over(in_order)).where(
        F.col("before").isNull() | (F.col("before") != document)
    )
    shared = stored(
        first_uses.groupBy(*line)
        .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct(*place)).alias("first"))
        .where(F.col("documents") >= min_documents)
        .drop("documents"),
        "shared_lines",
    )
    lost = lines.join(shared, line)
    if keep_first:
        lost = lost.where(F.struct(*place) != F.col("first"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % WORD_BITS)
    words = lost.groupBy("doc_id", "text_hash", F.floor(F.col("pos") / WORD_BITS).cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits")
    )
    by_document = words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"), F.max("word").alias("last")
    )
    return by_document.select(
        "doc_id",
        "text_hash",
        F.transform(F.sequence(F.lit(0), F.col("last")), lambda w: F.coalesce(F.col("words")[w], F.lit(-1).cast("long"))).alias(
            "keep_bits"
        ),
    )


def with_kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with all its ``lines`` and the ``kept`` ones."""
    left, right = docs.alias("d"), bitmaps.alias("b")
    same = F.col("d.doc_id").eqNullSafe(F.col("b.doc_id")) & (text_hash(F.col("d.text")) == F.col("b.text_hash"))
    joined = left.join(right, same, "left").select(F.struct("d.*").alias("doc"), "b.keep_bits")

    def stays(_: Column, i: Column) -> Column:
        word = F.coalesce(F.get("keep_bits", F.floor(i / WORD_BITS).cast("int")), F.lit(-1).cast("long"))
        return word.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i % WORD_BITS)) != 0

    lines = split_lines(F.col("doc.text"))
    return joined.select("doc", lines.alias("lines"), F.filter(lines, stays).alias("kept"))


def drop_shared_lines(docs: DataFrame, **rule) -> DataFrame:
    """``docs`` with the same columns and rows, their text without shared lines.

    A text of which no line is left becomes empty; a NULL text stays NULL.
    ``rule`` goes to :func:`keep_bitmaps`.
    """
    kept = with_kept_lines(docs, keep_bitmaps(docs, **rule))
    text = F.when(F.col("doc.text").isNotNull(), F.array_join("kept", "\n"))
    return kept.select(*[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])


def line_report(docs: DataFrame, **rule) -> DataFrame:
    """Per row of ``docs``: ``n_lines``, ``n_dropped`` and the SHA-256 of the text that stays."""
    kept = with_kept_lines(docs.select("doc_id", "text"), keep_bitmaps(docs, **rule))
    return kept.select(
        "doc.doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"),
    )
