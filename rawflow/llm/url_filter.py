"""Which URLs to crawl or keep: rules for known sites, a classifier for the rest.

The classifier is a logistic regression over hashed runs of three and four characters of host and
path, trained on a small labelled table.  Everything runs inside Spark SQL and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# (verdict, host, path prefix)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Words in the names of sites that gamble, sell sex, pills, loans or fakes, pirate, track or spam
BLOCKED_WORDS = (
    "casino jackpot roulette blackjack poker slots gambling betting bets bookie lottery wager bingo "
    "baccarat porn porno xxx sex sexy nude naked escort escorts camgirls adult hentai milf fetish "
    "hookup singles erotic viagra cialis pills xanax tramadol steroids pharmacy slimming payday loans "
    "fastcash replica fake counterfeit knockoff warez torrent torrents crack cracked keygen serials "
    "nulled piracy tracker tracking clicks adserver adserve popunder popup banners adclick affiliate "
    "spam spammer backlinks phishing malware scam giveaway freeprize winner doubler getrich "
    "earnmoney").split()
# Words in the names of ordinary sites, some with parts of the words above
ORDINARY_WORDS = (
    "library museum theatre gallery orchestra choir catholic church temple parish school college "
    "university academy institute research science physics chemistry biology astronomy geology history "
    "heritage archive letters journal gazette herald tribune weather climate river mountain forest "
    "garden botanic wildlife birds fishing hiking cycling running athletics football cricket hockey "
    "swimming racetrack soundtrack railway transit airport harbour bridge council "
    "parliament justice police hospital clinic medicine dental nursing pillar caterpillar pillow "
    "recipes kitchen bakery coffee restaurant brewery farmers market carpentry plumbing electric "
    "engineering hardware software python linux database network browser encyclopedia dictionary "
    "translation grammar poetry novels comics cinema radio television podcast photography painting "
    "pottery knitting fashion furniture architecture housing insurance savings charity volunteers "
    "community family parenting children toys puzzles chess essex sussex middlesex sextant adulteducation "
    "alphabets betterlife bethany winery windmill scampi clickandcollect crackers banner loanword "
    "anderson foster schneider moreau rossi garcia novak jensen kowalski ferrari dubois tanaka").split()
# What either kind of site adds to its name
_SHARED_WORDS = "online best my the world club group center zone hub free top pro info home daily".split()
_PREFIXES = ("", "www.", "m.", "blog.", "news.", "shop.")
_ENDINGS = ("com", "org", "net", "info", "eu", "co.uk", "de")
_PATHS = ("", "/", "/en/120", "/fr/7.html", "/de/431/", "/es/88", "/index.html", "/about")


def site_names(words: list[str]) -> list[str]:
    """Four hosts for each word: alone, and joined with a word that any site may have or with another
    of `words`.  Prefixes and endings take turns, so they say nothing about the kind."""
    hosts = []
    for i, word in enumerate(words):
        shared, other = _SHARED_WORDS[i % len(_SHARED_WORDS)], words[(7 * i + 3) % len(words)]
        for j, name in enumerate((word, f"{shared}-{word}", f"{word}{shared}", f"{word}-{other}")):
            hosts.append(f"{_PREFIXES[(i + j) % len(_PREFIXES)]}{name}.{_ENDINGS[(i + 3 * j) % len(_ENDINGS)]}")
    return hosts


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for null or a URL without `://`."""
    part = lambda n: F.coalesce(
        F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def labelled_urls(spark: SparkSession, blocked: list[str] = BLOCKED_WORDS,
                  ordinary: list[str] = ORDINARY_WORDS) -> DataFrame:
    """host, path and label (1 blocked) for the sites named after the given words, each with two
    paths."""
    sites = lambda words, label: spark.range(1).select(
        F.posexplode(F.split(F.lit(" ".join(site_names(words))), " ")).alias("i", "host"),
        F.lit(label).alias("label"))
    paths = F.array(*map(F.lit, _PATHS))
    return (sites(blocked, 1).unionByName(sites(ordinary, 0))
            .select("host", "label", F.explode(F.array(*(
                F.get(paths, (F.col("i") + shift) % len(_PATHS)) for shift in (0, 3)))).alias("path")))


def _letters(urls: DataFrame) -> DataFrame:
    return urls.withColumn("letters", F.split(F.concat("host", "path"), ""))


def train(labelled: DataFrame, slots: int = 1 << 15) -> PipelineModel:
    """A classifier from rows of host, path and label (1 to block).  Both kinds weigh the same."""
    blocked = F.avg("label").over(Window.partitionBy())  # the labels are few
    weighted = labelled.withColumn("weight", F.when(F.col("label") == 1, 0.5 / blocked)
                                   .otherwise(0.5 / (1 - blocked)))
    steps = [step for n in (3, 4) for step in (
        NGram(n=n, inputCol="letters", outputCol=f"grams{n}"),
        HashingTF(numFeatures=slots, binary=True, inputCol=f"grams{n}", outputCol=f"hashed{n}"))]
    steps += [VectorAssembler(inputCols=["hashed3", "hashed4"], outputCol="features"),
              LogisticRegression(regParam=0.002, standardization=False, maxIter=60, weightCol="weight")]
    return Pipeline(stages=steps).fit(_letters(weighted))


def _rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits as (length, rule, verdict), or null.  A rule holds for its host
    and all hosts below it, where the path starts with the rule's."""
    fits = [F.when(((F.col("host") == host) | F.col("host").endswith("." + host))
                   & F.col("path").startswith(path),
                   F.struct(F.lit(len(host + path)).alias("length"), F.lit(host + path).alias("rule"),
                            F.lit(verdict).alias("verdict")))
            for verdict, host, path in rules]
    return F.array_max(F.array(*fits))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES,
               labelled: DataFrame | None = None, block_from: float = 0.7) -> DataFrame:
    """page_id, host, path, the rule that decides (null if none), verdict (allow or block) and the
    classifier's probability that the URL should be blocked, for every row of `pages`."""
    model = train(labelled_urls(pages.sparkSession) if labelled is None else labelled)
    host, path = url_parts("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = model.transform(_letters(urls)).select(
        "page_id", "host", "path", _rule(rules).alias("found"),
        vector_to_array("probability")[1].alias("block_probability"))
    guess = F.when(F.col("block_probability") >= block_from, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "found.rule",
                         F.coalesce("found.verdict", guess).alias("verdict"), "block_probability")
