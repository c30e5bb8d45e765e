"""Quality rules whose thresholds follow each language and source.

Every text gets a few ratios.  Quantile sketches of the ratios are built per
language and source, and merged into one per language for groups too small to
judge by themselves.  A text is dropped when a ratio lies far outside its
group.  Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.stage import materialize

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
#: Ratio -> the least spread that counts, so groups of near-equal texts don't reject small departures.
RATIOS = {"word_length": 0.5, "symbols": 0.03, "marks": 0.1, "capitals": 0.03, "repeated_lines": 0.1, "repeated_words": 0.05}
#: Spreads between a group's median and its limits.
REACH = 5.0
#: Texts that a group needs for limits of its own.
LEAST_GROUP = 100


def _covered(windows: Column) -> Column:
    """Words inside three-word windows that occur twice or more, from (hash, place) pairs in order."""
    same = lambda x, other: F.coalesce(x["hash"] == other["hash"], F.lit(False))
    again = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
    return F.sort_array(F.transform(again, lambda x: x["place"]))


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` with counts of each text and the ratios of ``RATIOS``.

    Words are runs of characters other than ASCII white space.  A null text has
    no words; a text without words has null ratios.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *RATIOS]
    others = [F.col(c) for c in docs.columns if c not in (text, *made)]
    whole = F.coalesce(F.col(text), F.lit(""))
    kept = [F.struct(*others, F.lit(0).alias("_")).alias("_row")]
    split = docs.select(*kept, whole.alias("_text"), F.array_remove(F.split(whole, GAP), "").alias("_words"),
                        F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    at = lambda i: F.get("_words", i)
    hashes = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.struct(F.xxhash64(at(i), at(i + 1), at(i + 2)).alias("hash"), i.alias("place"))))
    count = lambda pattern: F.length("_text") - F.length(F.regexp_replace("_text", pattern, ""))
    counted = split.select(
        "_row", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        count(r"\p{Punct}+").alias("_marks"), count(r"[A-Z]+").alias("_capitals"), F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(hashes).alias("_windows"))
    placed = counted.withColumn("_places", _covered(F.col("_windows"))).drop("_windows")
    reach = F.transform("_places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - p, F.lit(3))))
    found = placed.withColumn("n_repeat_words", F.coalesce(F.aggregate(reach, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
    per_word = lambda c: F.when(F.col("n_words") > 0, F.col(c) / F.col("n_words"))
    values = {"word_length": per_word("word_chars"), "symbols": per_word("n_symbols"), "marks": per_word("_marks"),
              "capitals": F.when(F.col("word_chars") > 0, F.col("_capitals") / F.col("word_chars")),
              "repeated_lines": F.when(F.col("_n_lines") > 0, F.col("n_dup_lines") / F.col("_n_lines")),
              "repeated_words": per_word("n_repeat_words")}
    return found.select("_row.*", *made[:5], *(values[k].alias(k) for k in RATIOS)).drop("_")


def group_limits(measured: DataFrame, language: str = "lang", source: str = "source",
                 least: int = LEAST_GROUP, reach: float = REACH) -> DataFrame:
    """Per language and source, the lowest and highest value of every ratio that is kept."""
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k) for c, k in ((language, "_language"), (source, "_source"))]
    own = measured.where("n_words > 0").groupBy(*keys).agg(
        F.count("*").alias("texts"), *(F.kll_sketch_agg_double(k).alias(k) for k in RATIOS))
    own = materialize(own, "quantile-sketches")
    wide = own.groupBy("_language").agg(*(F.kll_merge_agg_double(k).alias(f"{k}_all") for k in RATIOS))

    def limits(name: str) -> Column:
        sketch = F.when(F.col("texts") >= least, F.col(name)).otherwise(F.col(f"{name}_all"))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        spread = reach * F.greatest(high - low, F.lit(RATIOS[name]))
        return F.struct((middle - spread).alias("low"), (middle + spread).alias("high")).alias(f"{name}_limits")

    return own.join(wide, "_language").select("_language", "_source", *map(limits, RATIOS))


def apply_quality_rules(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
                        least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """``docs`` without the text, with its counts, ``base_failed``, ``broken`` and ``kept``.

    ``base_failed`` marks texts with under ``least_words`` words or with more
    than ``most_repeated`` of them in repeated three-word windows.  ``broken``
    names the ratios outside their group's limits.  Null languages and sources
    are groups of their own.  Null, empty and blank texts are dropped.
    """
    measured = materialize(measure_texts(docs, text), "text-measures")
    limits = group_limits(measured, language, source)
    keyed = measured.withColumns({"_language": F.coalesce(F.col(language).cast("string"), F.lit("")),
                                  "_source": F.coalesce(F.col(source).cast("string"), F.lit(""))})
    outside = F.array_compact(F.array(*(
        F.when((F.col(k) < F.col(f"{k}_limits.low")) | (F.col(k) > F.col(f"{k}_limits.high")), F.lit(k)) for k in RATIOS)))
    judged = keyed.join(limits, ["_language", "_source"], "left").withColumns({
        "base_failed": (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")),
        "broken": outside})
    drop = [f"{k}_limits" for k in RATIOS]
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0)).drop("_language", "_source", *drop)
