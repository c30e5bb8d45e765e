"""URL filter: host and path rules first, boosted trees on lexical features for the rest.

The trees learn from a sample of the URLs that the rules decide; the shares of
blocked URLs per suffix count all of them.  Everything here is a
DataFrame expression or a library model that runs inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.labelled import within_share
from starweave.operators.stage import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "hyphens"]
#: Parts of a URL whose share of blocked training URLs is a feature.
SUFFIXES = {"domain_suffix": "substring_index(host, '.', -1)", "host_suffix": "substring_index(host, '.', -2)",
            "section": "get(split(path, '/'), 1)", "file_suffix": "regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$', 1)"}
#: Labelled URLs that the trees are fitted on, about.
SAMPLE_ROWS = 20_000


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    rest = F.when(url.contains("://"), F.expr("substring(_url, locate('://', _url) + 3)"))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits ``host`` or a parent domain of it, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.when(fits & F.col("path").startswith(slash + path), F.lit(rule)).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (``_url``, ``host``, ``path``) with the columns of ``FEATURES`` and ``SUFFIXES``."""
    size, url = F.length("_url"), F.col("_url")
    share = lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda a, c: a + F.when(
        F.length(c) > 0, -share(c) * F.log2(F.greatest(share(c), F.lit(1e-12)))).otherwise(0.0))
    values = [size.cast("double"), F.length("host").cast("double"), F.size(F.split("path", "/")).cast("double"),
              F.size(F.split("host", r"\.")).cast("double"), F.when(size > 0, count("[0-9]") / size).otherwise(0.0),
              F.when(size > 0, entropy).otherwise(0.0), count("[?&][^=&#]+="), count("-")]
    return urls.withColumns(dict(zip(FEATURES, values)) | {k: F.coalesce(F.expr(v), F.lit("")) for k, v in SUFFIXES.items()})


def _rates(labelled: DataFrame, name: str, strength: float = 20.0) -> DataFrame:
    """Share of blocked URLs per value, drawn to one half for rare values."""
    return labelled.groupBy(name).agg(
        ((F.sum("label") + strength / 2) / (F.count("*") + strength)).alias(f"{name}_rate"))


def filter_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", sample_rows: int = SAMPLE_ROWS,
                trees: int = 8, depth: int = 4) -> DataFrame:
    """The columns of ``pages`` with host, path, rule, verdict and block_score.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  URLs that no rule
    fits are blocked when the trees give them a probability over one half.
    Columns of those names are replaced.  A null URL is judged as an empty one.
    If the rules decide no URL, or all alike, the rest gets that verdict, or
    ``allow``.
    """
    made = ["host", "path", "rule", "verdict", "block_score"]
    row = F.struct(*(F.col(c) for c in pages.columns if c not in made)).alias("_row")
    urls = pages.select(row, F.coalesce(F.col(url), F.lit("")).alias("_url"))
    host, path = split_url(F.col("_url"))
    urls = urls.withColumns({"host": host, "path": path})
    urls = materialize(urls.withColumn("rule", matching_rule(rules)), "urls")
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None)
    given = F.try_element_at(verdicts, F.col("rule")) if rules else F.lit(None).cast("string")
    labelled = urls.where("rule is not null").withColumn("label", (given == "block").cast("double"))
    counts = {r[0]: r[1] for r in labelled.groupBy("label").count().collect()}
    kept = lambda block, score: [F.col("_row.*"), "host", "path", "rule",
                                 F.coalesce(given, F.when(block, "block").otherwise("allow")).alias("verdict"), score.alias("block_score")]
    if len(counts) < 2:
        alike = float(next(iter(counts), 0.0))
        return urls.select(*kept(F.lit(alike > 0), F.lit(alike)))
    chosen = labelled.where(within_share(F.xxhash64("_url"), sample_rows, sum(counts.values())))
    fitting = materialize(lexical_features(chosen), "labelled-urls")
    rated, all_labelled = lexical_features(urls), lexical_features(labelled)
    for name in SUFFIXES:
        rates = materialize(_rates(all_labelled, name), "suffix-rates")
        rated = rated.join(rates, name, "left")
        fitting = fitting.join(rates, name, "left")
    inputs = FEATURES + [f"{k}_rate" for k in SUFFIXES]
    gather = VectorAssembler(inputCols=inputs, outputCol="_features")
    half = {f"{k}_rate": 0.5 for k in SUFFIXES}
    model = GBTClassifier(featuresCol="_features", maxIter=trees, maxDepth=depth, seed=7).fit(
        gather.transform(fitting.fillna(half)))
    judged = model.transform(gather.transform(rated.fillna(half)))
    score = vector_to_array("probability")[1]
    return judged.select(*kept(score > 0.5, score))
