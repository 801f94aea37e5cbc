"""Rule-based quality filter whose thresholds adapt to each language and source.

Measures of every text are summarised in mergeable quantile sketches for each language and
source. A measure fails where it lies far outside the middle of its own group: several
deviations from the median, the deviation read off the group's quantiles. So a source with
varied texts allows more than a uniform one, and no limit is fixed beforehand. Groups too
small for quantiles of their own use the merged sketches of their language, and small
languages those of all texts; so do groups in which a measure hardly ever varies.
All work stays in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .word_columns import SPACE_CLASS, words_of

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
GROUP_DOCS = 200  # documents that a group needs for thresholds of its own
REACH = 11.0  # deviations that a measure may lie from the median
# Quantiles that show the deviation, with their distance from the median in a normal distribution. The
# first one that differs from the median counts, as most texts have no symbols or repeated lines at all.
LADDER = {0.75: 0.6745, 0.9: 1.2816, 0.95: 1.6449, 0.99: 2.3263}

MEASURES = ["symbols_per_word", "marks_per_word", "capitals_per_char", "duplicate_line_share", "chars_per_word"]
TWO_SIDED = {"chars_per_word"}


def _repeated_windows(words: str) -> Column:
    """Hash and place of each window of words in the array column ``words``, null if none repeats."""
    count = F.size(words)
    windows = F.when(
        count > WINDOW,
        F.transform(F.sequence(F.lit(1), count - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW)))),
    )
    return windows


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to ``docs`` (``text``), and drop the text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    inside windows of eight that occur twice or more in the text) and the shares in ``MEASURES``.
    """
    text = F.coalesce("text", F.lit(""))
    steps = docs.withColumn("_words", words_of(F.col("text")))
    steps = steps.withColumn("_windows", _repeated_windows("_words"))
    # Windows sorted by hash, kept only where some hash occurs twice.
    steps = steps.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ),
    )
    neighbour = lambda x, i: F.get("_sorted", i)["h"].eqNullSafe(x["h"])
    steps = steps.withColumn(
        "_places",
        F.sort_array(F.transform(F.filter("_sorted", lambda x, i: neighbour(x, i - 1) | neighbour(x, i + 1)), lambda x: x["at"])),
    )
    # Each window covers eight words, or those up to the next repeated window.
    covered = F.aggregate(
        F.zip_with("_places", F.slice("_places", 2, F.size("_places")), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0),
        lambda total, x: total + x,
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(SPACE_CLASS.replace("[", "[^", 1)))
    steps = steps.withColumn("_lines", lines)
    counts = steps.withColumns(
        {
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("bigint"),
            "_marks": F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]")),
            "_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "_n_lines": F.size("_lines"),
        }
    )
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    shares = {
        "symbols_per_word": share("n_symbols", "n_words"),
        "marks_per_word": share("_marks", "n_words"),
        "capitals_per_char": share("_capitals", "word_chars"),
        # One repeated line is a large share of a short text, and no sign of a bad one.
        "duplicate_line_share": F.try_divide(F.greatest(F.col("n_dup_lines") - 1, F.lit(0)).cast("double"), F.col("_n_lines")),
        "chars_per_word": share("word_chars", "n_words"),
    }
    hidden = ["text", "_words", "_windows", "_sorted", "_places", "_lines", "_marks", "_capitals", "_n_lines"]
    return counts.withColumns(shares).drop(*hidden)


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Median, lowest and highest accepted value of each measure for every ``lang`` and ``source``.

    A limit is null where the measure varies in next to no text, or has no lower limit.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    merged = [F.sum("docs").alias("docs"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    by_lang, overall = sketches.groupBy("lang").agg(*merged), sketches.agg(*merged)
    own, wide, all_docs = sketches.alias("own"), by_lang.alias("wide"), overall.alias("whole")
    joined = own.join(wide, F.col("own.lang").eqNullSafe(F.col("wide.lang"))).join(all_docs, F.lit(True))  # one row

    levels = [(F.col(f"{name}.docs") >= least, name) for name, least in (("own", GROUP_DOCS), ("wide", GROUP_DOCS), ("whole", 0))]

    def quantile(level: str, measure: str, q: float) -> Column:
        sketch = F.col(f"{level}.{measure}")
        return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(q)))

    def limits(measure: str) -> list[Column]:
        middle = F.coalesce(*[F.when(enough, quantile(level, measure, 0.5)) for enough, level in levels])

        def deviation(side: int) -> Column:
            found = []
            for enough, level in levels:
                for q, distance in LADDER.items():
                    apart = side * (quantile(level, measure, 0.5 + side * (q - 0.5)) - quantile(level, measure, 0.5))
                    found.append(F.when(enough & (apart > 0), apart / distance))
            return F.coalesce(*found)

        lowest = middle - REACH * deviation(-1) if measure in TWO_SIDED else F.lit(None).cast("double")
        return [middle.alias(f"{measure}_middle"), lowest.alias(f"{measure}_low"), (middle + REACH * deviation(1)).alias(f"{measure}_high")]

    return joined.select("own.lang", "own.source", *[c for m in MEASURES for c in limits(m)])


def filter_by_rules(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``; others are ignored).

    Returns ``doc_id``, the counts of :func:`text_measures`, ``base_failed`` (under 20 words,
    or over 30 % of words in repeated windows) and ``kept`` (neither that nor any measure
    outside its limits). A null text has no words; null languages and sources are groups of
    their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = text_measures(docs.select("doc_id", "text", "lang", "source")).checkpoint()
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    d, t = measured.alias("d"), adaptive_limits(measured.where(~failed)).alias("t")
    same = F.col("d.lang").eqNullSafe(F.col("t.lang")) & F.col("d.source").eqNullSafe(F.col("t.source"))
    outside = F.lit(False)
    by_chance = 0.5 / F.sqrt("d.n_words")  # a share of so many words deviates by no more, where quantiles show nothing
    for m in MEASURES:
        value = F.col(f"d.{m}")
        highest = F.coalesce(f"t.{m}_high", F.col(f"t.{m}_middle") + REACH * by_chance)
        outside |= F.coalesce(value > highest, F.lit(False)) | F.coalesce(value < F.col(f"t.{m}_low"), F.lit(False))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return d.join(t, same, "left").select(
        "d.doc_id", *[f"d.{c}" for c in counts], failed.alias("base_failed"), (~failed & ~outside).alias("kept")
    )


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Apply the adaptive quality rules to the whole ``documents`` table."""
    return filter_by_rules(read_table(spark, base, "documents"))
