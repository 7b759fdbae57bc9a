"""Filter documents by quality limits that follow each language and source.

Fixed limits suit one kind of text and fail others: tables have many symbols,
some languages have longer words.  Here each measure of a document is compared
with the spread of that measure in its own language and source.  The spread
comes from *mergeable quantile sketches*: counts of documents in bins whose
width grows with the value, so a quantile is off by at most a fixed share of
itself.  Sketches of parts add up to that of the whole, in any order, to the
same counts.  All of it is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.session import run_dir

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+', 0)"

#: Words in three-word windows found twice or more.  A window's hash takes the high bits of a number and its
#: place the low ones; after sorting, equal windows are neighbours.
_REPEATED = """
transform(array(length(bin(size(w)))), b ->
  transform(array(sort_array(transform(sequence(0, size(w) - 3), i ->
      shiftleft(xxhash64(get(w, i), get(w, i + 1), get(w, i + 2)), b) | cast(i as bigint)))), k ->
    aggregate(
      sort_array(filter(transform(sequence(0, size(k) - 1), j ->
        if(shiftright(get(k, j), b) = coalesce(shiftright(get(k, j - 1), b), -1 - shiftright(get(k, j), b))
           or shiftright(get(k, j), b) = coalesce(shiftright(get(k, j + 1), b), -1 - shiftright(get(k, j), b)),
           get(k, j) & (shiftleft(1L, b) - 1), -1L)), p -> p >= 0)),
      named_struct('n', 0L, 'upto', 0L),
      (a, p) -> named_struct('n', a.n + p + 3 - greatest(p, a.upto), 'upto', p + 3),
      a -> a.n))[0])[0]
"""

_COUNTS = f"""
transform(array({_WORDS}), w -> named_struct(
  'n_words', cast(size(w) as bigint),
  'word_chars', aggregate(w, 0L, (n, x) -> n + char_length(x)),
  'n_repeat_words', if(size(w) < 3, 0L, {_REPEATED})))[0]
"""

_DUP_LINES = r"""
transform(array(filter(split(coalesce(text, ''), '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')),
  x -> cast(size(x) - size(array_distinct(x)) as bigint))[0]
"""

LEAST_WORDS = 50
MOST_REPEATED_PCT = 50
#: Relative width of a sketch's bins, and documents' worth of the wider group's sketch that a group's own is merged with.
BIN_GROWTH = 1.02
LENT_DOCS = 20

#: How far from the middle half of its group a measure may lie: spreads, and a least distance for even groups.
MEASURES: dict[str, tuple[float, float]] = {
    "chars_per_word": (4.0, 1.5),
    "symbols_per_word": (4.0, 0.25),
    "dup_lines_per_word": (4.0, 0.02),
    "repeated_share": (4.0, 0.3),
}


def text_counts(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``lang``, ``source`` and counts; a null text has no words."""
    return docs.select(
        F.col("doc_id").cast("long"),
        "lang",
        "source",
        F.expr(_COUNTS).alias("c"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.expr(_DUP_LINES).alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", "c.n_words", "c.word_chars", "n_symbols", "n_dup_lines", "c.n_repeat_words")


def _measures() -> dict[str, Column]:
    n = F.greatest("n_words", F.lit(1))
    return {
        "chars_per_word": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "dup_lines_per_word": F.col("n_dup_lines") / n,
        "repeated_share": F.col("n_repeat_words") / n,
    }


def sketch(values: DataFrame, keys: list[str]) -> DataFrame:
    """Quantile sketches of each measure for each group: documents ``n`` in each ``bin``; bin -1 holds zero."""
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in MEASURES]))
    binned = F.when(F.col("m.x") <= 1e-6, -1).otherwise(F.ceil(F.log("m.x") / math.log(BIN_GROWTH)) + 1000)
    return (
        values.select(*keys, stacked.alias("m"))
        .groupBy(*keys, F.col("m.measure").alias("measure"), binned.cast("int").alias("bin"))
        .agg(F.count("*").alias("n"))
    )


def _cells(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """The merged sketch of each group and measure as one array ``cells`` of (bin, n)."""
    merged = sketches.groupBy(*keys, "measure", "bin").agg(F.sum("n").cast("double").alias("n"))
    return merged.groupBy(*keys, "measure").agg(F.collect_list(F.struct("bin", "n")).alias("cells"))


def _total(cells: str) -> Column:
    return F.aggregate(cells, F.lit(0.0), lambda n, c: n + c["n"])


def _with_lent(groups: DataFrame, wider: DataFrame, keys: list[str]) -> DataFrame:
    """Sketches of ``groups`` with ``LENT_DOCS`` documents added, spread like those of the wider group."""
    names = [*keys, "measure"]
    lent = F.transform("cells", lambda c: F.struct(c["bin"].alias("bin"), (c["n"] * LENT_DOCS / F.col("total")).alias("n")))
    other = wider.withColumn("total", _total("cells")).select(*[F.col(k).alias(f"{k}_w") for k in names], lent.alias("lent"))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_w")) for k in names]
    own = [c for c in groups.columns if c != "cells"]
    return groups.join(F.broadcast(other), same).select(*own, F.concat("cells", "lent").alias("cells"))


def limits(sketches: DataFrame) -> DataFrame:
    """Lowest and highest usual value of each measure for each language and source, from their sketches.

    A source's sketch is merged with a few documents' worth of its language's, and
    that with as much of all documents': the fewer documents a source has, the
    more its limits lean on its language.
    """
    everywhere = _cells(sketches, [])
    languages = _with_lent(_cells(sketches, ["lang"]), everywhere, [])
    groups = _with_lent(_cells(sketches, ["lang", "source"]), languages, ["lang"])
    ranked = groups.select("lang", "source", "measure", F.sort_array("cells").alias("cells")).withColumn("docs", _total("cells"))

    def at(q: float) -> Column:
        start = F.struct(F.lit(0.0).alias("upto"), F.lit(-1).alias("bin"))
        found = F.aggregate(
            "cells",
            start,
            lambda a, c: F.when(a["upto"] >= q * F.col("docs"), a).otherwise(
                F.struct((a["upto"] + c["n"]).alias("upto"), c["bin"].alias("bin"))
            ),
        )["bin"]
        return F.when(found < 0, 0.0).otherwise(F.pow(F.lit(BIN_GROWTH), found - 1000.5))

    quartiles = ranked.select("lang", "source", "measure", at(0.25).alias("low"), at(0.75).alias("high"))
    spread = F.create_map(*[F.lit(x) for m, (k, _) in MEASURES.items() for x in (m, k)])[F.col("measure")]
    least = F.create_map(*[F.lit(x) for m, (_, d) in MEASURES.items() for x in (m, d)])[F.col("measure")]
    reach = F.greatest(spread * (F.col("high") - F.col("low")), least)
    return quartiles.groupBy("lang", "source").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("low") - reach)).alias(f"{m}_from") for m in MEASURES],
        *[F.max(F.when(F.col("measure") == m, F.col("high") + reach)).alias(f"{m}_to") for m in MEASURES],
    )


def judge(docs: DataFrame) -> DataFrame:
    """Counts of every row, ``base_failed`` and ``kept``.

    A row fails the base rules with fewer than 50 words or with over half of its
    words in repeated three-word windows.  Others are kept if every measure lies
    within the limits of their language and source, which lean on the whole
    language the more, the fewer such documents the source has.  Null languages and sources are groups of their own; a
    null text fails the base rules; repeated rows and null ids are judged like
    others.

    The counts are written once to the shared folder, so the texts are read once.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "quality")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PCT * F.col("n_words")
    )
    text_counts(docs).withColumn("base_failed", failed).write.parquet(path)
    counts = spark.read.parquet(path).withColumns(_measures())
    by_source = sketch(counts.where("not base_failed"), ["lang", "source"])
    usual = limits(by_source).withColumnsRenamed({"lang": "lang_", "source": "source_"})
    out = counts.join(usual, F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_")), "left")
    within = F.lit(True)
    for m in MEASURES:
        within &= F.coalesce(F.col(m).between(F.col(f"{m}_from"), F.col(f"{m}_to")), F.lit(True))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return out.select(*names, (~F.col("base_failed") & within).alias("kept"), "lang", "source")
