"""Document fingerprints: the smallest hashes of a text's word shingles, kept as a sorted list.

Two such lists tell how much the texts share, how much of one the other contains and how many distinct
shingles there are, and the smallest hashes of two parts give the fingerprint of the whole. Everything here
is an expression over columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.shared import saved

SHINGLE = 5
#: Hashes kept per document; an estimated likeness is off by 0.06 at most times.
KEPT = 64

SEPARATORS = r"[\x20\x09-\x0D]+"


def words(text: str) -> Column:
    """The words of a text column; none for a null or blank text."""
    inner = F.expr(rf"trim(BOTH ' \t\n\u000B\u000C\r' FROM {text})")
    return F.when(F.coalesce(inner, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(inner, SEPARATORS))


def fingerprint(word_list: str) -> Column:
    """The smallest distinct shingle hashes of a column of words; fewer words than a shingle has make one."""
    run = ", ".join(f"get({word_list}, i + {k})" for k in range(SHINGLE))
    hashes = F.expr(
        f"if(size({word_list}) = 0, cast(array() as array<bigint>), "
        f"transform(sequence(0, greatest(0, size({word_list}) - {SHINGLE})), i -> xxhash64({run})))"
    )
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, KEPT)


def merged(left: str, right: str) -> Column:
    """The fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, KEPT)


def resemblance(left: str, right: str) -> Column:
    """The share of shingles that two texts have in common, from 0 to 1; texts without words are alike."""
    both = F.array_intersect(merged(left, right), F.array_intersect(left, right))
    return F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0).otherwise(F.size(both) / F.size(merged(left, right)))


def distinct_shingles(sketch: str) -> Column:
    """How many distinct shingles a text has: exact while all are kept, else estimated from how dense they lie."""
    reach = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < KEPT, F.size(sketch).cast("double")).otherwise((KEPT - 1) / reach)


def containment(left: str, right: str) -> Column:
    """The share of the left text's shingles that the right text has too."""
    shared = resemblance(left, right) / (1 + resemblance(left, right))
    own, other = distinct_shingles(left), distinct_shingles(right)
    return F.when(F.size(left) > 0, F.least(F.lit(1.0), shared * (own + other) / own)).otherwise(1.0)


def as_text(sketch: str) -> Column:
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def followers(docs: DataFrame) -> DataFrame:
    """For each ``doc_id`` the one below it, ``next_id``, or the highest after the lowest; carries ``n_chars``.

    Rows are numbered by ranges of ids, and only the borders of these ranges meet in one place.
    """
    placed = saved(
        docs.select("doc_id", "n_chars").repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ranges"
    )
    borders = placed.groupBy("part").agg(F.max("doc_id").alias("top"))
    highest = F.max("top").over(Window.partitionBy())
    borders = borders.select("part", F.coalesce(F.lag("top").over(Window.orderBy("part")), highest).alias("before"))
    below = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return placed.withColumn("below", below).join(borders, "part").select(
        "doc_id", "n_chars", F.coalesce("below", "before").alias("next_id")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited one, whose second half gives way to the start of the next document.

    The next document is the one with the next lower ``doc_id``; the highest follows the lowest. Returns
    ``doc_id``, ``n_chars``, ``edited`` (that text), ``sketch``, ``edited_sketch`` and ``next_sketch``. A null text is
    empty, rows that repeat a doc_id count once, with the greatest text, and other columns are ignored.
    """
    docs = docs.filter("doc_id is not null")
    texts = docs.groupBy("doc_id").agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
    sizes = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"))
    after = followers(sizes.groupBy("doc_id").agg(F.max("n_chars").alias("n_chars")))
    heads = (
        texts.join(after.select(F.col("doc_id").alias("of"), F.col("next_id").alias("doc_id"), "n_chars"), "doc_id")
        .select("of", F.expr("left(text, cast(n_chars div 2 as int))").alias("head"), words("text").alias("next_words"))
        .select(F.col("of").alias("doc_id"), "head", fingerprint("next_words").alias("next_sketch"))
    )
    return (
        texts.join(heads, "doc_id")
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", F.expr("concat(left(text, cast(n_chars - n_chars div 2 as int)), left(head, cast(n_chars div 2 as int)))"))
        .select("doc_id", "n_chars", "edited", "next_sketch", words("text").alias("own"), words("edited").alias("new"))
        .select("doc_id", "n_chars", "edited", fingerprint("own").alias("sketch"), fingerprint("new").alias("edited_sketch"), "next_sketch")
    )
