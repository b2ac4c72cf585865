"""Blocking pages by their address: stated rules first, a small trained classifier for the rest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.columns import free_name
from matchflow.sources.tables import read_table

#: Host, start of the path, verdict. A rule also holds for all subdomains of its host.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
FEATURES = 1 << 14
GRAM_LENGTHS = (3, 4, 5)

# The labelled addresses: words that hosts of each kind carry, set into the same few patterns.
BLOCKED_WORDS = ("casino", "poker", "slots", "jackpot", "win-big", "bets", "sportsbet", "cheap", "discount-pills", "pills", "pharma-rx", "adult",
                 "xxx", "porn", "sexcam", "spam", "link-farm", "spam-seo", "ads", "adserver", "ad-track", "tracker", "click-bait", "free-money",
                 "payday-loan", "replica-watch", "warez", "torrent-crack", "hot-dating", "get-rich")
ALLOWED_WORDS = ("news", "weather", "library", "university", "museum", "recipes", "gardening", "history", "physics", "city-council", "health-service",
                 "travel-notes", "bookshop", "orchestra", "football-club", "open-source", "chemistry", "photo-journal", "school", "train-times",
                 "the-herald", "northern-post", "islands", "then-and-now", "thirteen", "mountain", "river-trust", "attention", "nation", "thread")
#: The same words as folders on hosts of no kind, so that a path can decide too.
PATH_PATTERNS = ("https://river.example.org/{}/list", "http://www.example.com/en/{}/7.html", "https://m.example.net/{}")
# Most hosts are ordinary names, so the allowed side also has names put together from common syllables.
SYLLABLES = ("an", "ber", "con", "den", "er", "hal", "in", "lor", "mon", "ter", "the", "ton")
PATTERNS = ("https://www.{}.example.com/en/12", "http://m.{}.example.org/page/7.html", "https://blog.{}.example.net/de/index")


def host_of(url: Column) -> Column:
    """Between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to `?` or `#`; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest fitting rule as a struct of rule and verdict; null if none fits."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for of_host, of_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(of_path)
        fitting = F.when(fits, F.struct(F.lit(of_host + of_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def character_grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with the part it comes from."""

    def grams(mark: str, part: Column, length: int) -> Column:
        characters = F.split(part, "")
        starts = F.when(F.size(characters) >= length, F.sequence(F.lit(1), F.size(characters) - length + 1))
        found = F.transform(starts, lambda k: F.concat(F.lit(mark), F.array_join(F.slice(characters, k, length), "")))
        return F.coalesce(found, F.array().cast("array<string>"))

    return F.concat(*[grams(mark, part, length) for mark, part in (("h", F.concat(F.lit("."), host, F.lit("."))), ("p", path)) for length in GRAM_LENGTHS])


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """The built-in training table: url and label (1 for blocked)."""
    allowed = [*ALLOWED_WORDS, *(a + b for a in SYLLABLES for b in SYLLABLES)]
    rows = [(pattern.format(word), label) for words, label in ((BLOCKED_WORDS, 1.0), (allowed, 0.0)) for word in words for pattern in (*PATTERNS, *PATH_PATTERNS)]
    return spark.createDataFrame(rows, "url string, label double")


def fit(labelled: DataFrame) -> PipelineModel:
    rows = labelled.select("label", character_grams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams")).coalesce(1).cache()
    counts = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    model = Pipeline(stages=[counts, LogisticRegression(regParam=0.002, maxIter=50)]).fit(rows)
    rows.unpersist()
    return model


def judged(pages: DataFrame, model: PipelineModel) -> DataFrame:
    """`pages` (with url) plus one struct column, named by `free_name(pages, "address")`, of host, path,
    rule, verdict and probability of belonging to the blocked kind. Urls that are null or lack `://`
    have an empty host and path, and the classifier judges those like any other."""
    name = free_name(pages, "address")
    rows = pages.select(F.struct(*pages.columns).alias("row"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = model.transform(rows.withColumn("grams", character_grams(F.col("host"), F.col("path"))))
    chance = vector_to_array("probability")[1]
    rule = matching_rule(F.col("host"), F.col("path"))
    verdict = F.coalesce(rule["verdict"], F.when(chance > 0.5, "block").otherwise("allow"))
    return scored.select("row.*", F.struct("host", "path", rule["rule"].alias("rule"), verdict.alias("verdict"), chance.alias("chance")).alias(name))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block for the address of every row of `pages`."""
    rows = judged(read_table(spark, tables, "pages").select("page_id", "url"), fit(labelled_addresses(spark)))
    return rows.select("page_id", "address.*")
