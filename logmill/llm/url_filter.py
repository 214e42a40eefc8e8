"""URL filtering by rules and a classifier on hashed character n-grams.

The classifier is a logistic regression over the n-grams of host and path,
trained on a small table of labelled URLs.  Scoring is one projection over the
pages: splitting the URL, hashing its n-grams and weighing them all run inside
the JVM, and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.quality import let

FEATURES = 1 << 14
GRAMS = (3, 4, 5)
BLOCK_FROM = 0.7  # score from which an unknown URL is blocked; most URLs are wanted
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host, path start, verdict); a rule covers the host and its subdomains.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

# Invented hosts of the kinds to keep out: gambling, pills, adult, loans, fakes, downloads, spam, trackers.
UNWANTED_HOSTS = tuple(f"{name}.test" for name in (
    "casino-bonus online-casino royalcasino casino-slots vip-casino casinoroulette slots-jackpot megaslots poker-room "
    "pokerstake online-poker roulette-live sports-betting betting-tips bet-online livebets betting-odds "
    "jackpot-lottery lotto-jackpot gambling-club pills-online diet-pills buypills pharma-pills viagra-shop buy-viagra "
    "cialis-online generic-cialis cheapmeds meds-discount no-prescription weightloss-pills hot-xxx xxx-video "
    "xxxmovies porn-tube freeporn pornclips adult-cams adult-dating adultvideos sexcams live-sex sexy-dates "
    "escort-girls nude-pics webcam-nude hookup-tonight payday-loans fast-loans instant-loan loans-nocredit "
    "payday-cash easy-cash quick-cash cash-advance earn-money-fast free-money get-rich-quick forex-profits "
    "crypto-doubler bitcoin-profits replica-watches replica-bags fake-rolex replicashoes free-crack crack-keygen "
    "warez-keygen warez-download torrent-crack serial-keygen free-gift-cards win-prizes prize-winner claim-prize "
    "free-iphone spam-links seo-spam bulk-email-spam spammail link-exchange buy-backlinks cheap-backlinks "
    "buy-followers ads-server adserver ads-network banner-ads click-ads popup-ads adclick track-click clicktracker "
    "tracker-pixel tracking-pixel ad-tracking user-tracking webtracker affiliate-clicks popunder").split())
# Invented hosts of the kinds to keep: public services, learning, trades, leisure, news, names of people and places.
WANTED_HOSTS = tuple(f"{name}.test" for name in (
    "city-library weather-report river garden-notes history university science-news recipes open-docs museum "
    "travel-diary music-school local-paper mountain health-office software-guide chess-club railway farm-market "
    "physics poetry primary-school townhall fire-brigade bus-timetable harbour bicycle-repair bakery carpenter "
    "law-faculty dentist hospital botanic-garden astronomy mathematics chemistry geology birdwatching sailing-club "
    "football-results orchestra theatre cinema-guide art-gallery photography architecture bookshop publisher "
    "encyclopedia dictionary translation grammar parliament election-results statistics tax-office post-office "
    "savings-bank insurance energy-advice recycling water-supply forestry beekeeping gardening knitting cooking "
    "wine-cellar coffee-roaster hotel campsite hiking-trails ski-resort airport ferry maps linux-wiki python-tutorial "
    "databases compilers robotics electronics stadtwerke volkshochschule buecherei nachrichten wetterdienst gemeinde "
    "bibliotheque mairie boulangerie actualites musee-national ayuntamiento biblioteca noticias periodico escuela "
    "universidad cocina lindqvist okafor-family szymanski takahashi-studio macgregor van-der-berg llanberis gdansk "
    "reykjavik oaxaca thessaloniki nairobi-times anderson-and-sons the-northern-star").split())
PATHS = ("/", "/en/1204", "/de/77.html", "/fr/5120/", "/es/318", "/articles/2021/05", "/index.html", "/about")
PREFIXES = ("", "www.", "m.", "blog.")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a URL without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + F.lit(1), F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as struct ``(rule, verdict)``; null if none does."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by the part they come from.

    Each part is split into characters once, so the work grows with its length.
    """
    def of(part: Column, mark: str) -> Column:
        def each(chars: Column, n: int) -> Column:
            gram = lambda c, i: F.concat(F.lit(mark), c, *[F.coalesce(F.get(chars, i + k), F.lit("")) for k in range(1, n)])
            return F.slice(F.transform(chars, gram), F.lit(1), F.greatest(F.lit(1), F.size(chars) - F.lit(n - 1)))
        return let(F.split(F.concat(F.lit("^"), part, F.lit("$")), ""), lambda chars: F.concat(*[each(chars, n) for n in GRAMS]))
    return F.array_distinct(F.concat(of(host, "h"), of(path, "p")))


def labelled_urls(spark: SparkSession, unwanted: tuple[str, ...] = UNWANTED_HOSTS,
                  wanted: tuple[str, ...] = WANTED_HOSTS) -> DataFrame:
    """The small training table: every given host with a few prefixes and paths."""
    rows = [(f"{PREFIXES[i % len(PREFIXES)]}{host}", path, label)
            for label, hosts in ((1.0, unwanted), (0.0, wanted))
            for host in hosts for i, path in enumerate(PATHS)]
    return spark.createDataFrame(rows, "host string, path string, label double")


def _features() -> HashingTF:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")


def train(urls: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier on ``(host, path, label)``; label 1 marks unwanted URLs."""
    rows = _features().transform(urls.withColumn("grams", grams(F.col("host"), F.col("path"))))
    return LogisticRegression(regParam=0.01, maxIter=50).fit(rows.select("features", "label"))


def judged(pages: DataFrame, model: LogisticRegressionModel, id_col: str = "page_id",
           url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every page.

    ``verdict`` is the longest fitting rule's, else block where the classifier
    gives ``score`` of ``BLOCK_FROM`` or more.  A null URL or one without ``://`` has an
    empty host and path, and is allowed, as there is nothing to judge.  URLs of
    any length are judged whole.
    Repeated rows stay; other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")) \
        .withColumn("fit", matching_rule(F.col("host"), F.col("path"))) \
        .withColumn("grams", grams(F.col("host"), F.col("path")))
    scored = model.transform(_features().transform(rows)) \
        .withColumn("score", F.when((F.col("host") == "") & (F.col("path") == ""), 0.0)
                    .otherwise(vector_to_array("probability")[1]))
    return scored.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", F.when(F.col("score") >= BLOCK_FROM, "block").otherwise("allow"))
                         .alias("verdict"), "score")
