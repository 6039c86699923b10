"""Judging URLs by rules, and by a model of their characters where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path. It is
trained on a small table of labelled URLs, so it knows the wording of junk sites rather than
their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)

# A starting table of labelled URLs: 1 is to be blocked. The hosts are typical, not real.
LABELLED_URLS = """
1 http://www.online-casino-slots.com/play
1 https://casino-royal-bonus.net/en/jackpot
1 http://bestcasino.example.com/en/12
1 https://poker-and-casino.org/win/big
1 http://sports-betting-odds.com/bets/today
1 https://bets-online.net/en/free
1 http://freebets-daily.com/index.html
1 https://win-money-fast.com/en/register
1 http://lucky-winner-prize.net/claim
1 https://win-a-free-phone.com/de/1
1 http://buy-pills-online.com/en/order
1 https://pills-without-prescription.net/fr/shop
1 http://discount-pharmacy-pills.org/item/55
1 https://cheap-viagra-store.com/buy
1 http://cheap-replica-watches.net/en/77
1 https://cheap-meds.example.net/es/3
1 http://diet-pills-miracle.com/offer
1 http://adult-videos-free.com/watch
1 https://adult-dating-tonight.net/en/join
1 http://xxx-movies.net/en/5
1 https://free-porn-clips.com/cat/1
1 http://sexcams-live.com/room/9
1 https://adult-shop.example.org/de/4
1 http://ads-server.net/click
1 https://ads-banner-network.com/serve/300
1 http://click-track-ads.com/redirect
1 https://track-visitors.net/pixel/1
1 http://popup-ads.example.com/en/8
1 https://adtrack-media.net/imp
1 http://spam-links-directory.com/page/1
1 https://link-farm-seo.net/en/links
1 http://spam-blog.example.net/fr/6
1 https://content-farm-articles.com/spin/44
1 http://seo-farm-backlinks.org/buy
1 http://payday-loan-now.com/apply
1 https://free-crack-keygen.net/download
1 http://free-warez-downloads.com/full
1 https://free-gift-cards.net/survey
0 https://www.cityuniversity.edu/en/research
0 http://library.townhall.org/catalogue/12
0 https://blog.thomasweaver.net/en/2019
0 http://m.thenorthernpost.com/news/345
0 https://www.gardening-tips.org/roses
0 http://museum.example.org/fr/expositions
0 https://docs.opentools.org/en/install.html
0 http://www.theriverside.net/en/about
0 https://weather.example.com/de/berlin
0 http://history-of-science.edu/lectures/7
0 https://recipes.motherskitchen.com/soup/55
0 http://www.trainstation.net/timetable
0 https://forum.woodworkers.org/thread/1234
0 http://school.example.net/es/horario
0 https://www.publichealth.org/en/vaccines
0 http://maps.theregion.com/en/88
0 https://blog.astronomy-notes.net/2020/stars
0 http://news.example.com/en/471
0 https://www.anthropology.edu/fr/cours/3
0 http://www.healthydiet.org/en/vegetables
0 https://encyclopedia.thinkers.org/en/plato
0 http://m.travelnotes.net/de/alpen
0 https://www.theatre-nation.com/en/season
0 http://code.example.org/en/manual.html
0 https://www.lawreview.edu/articles/90
0 http://blog.another-thing.net/en/145
0 https://theology.example.edu/de/56
0 http://www.motionpictures.org/en/archive
0 https://stationery.example.com/en/pens
0 http://www.nationalpark.org/es/rutas
0 https://thehighstreet.net/en/shops/14
0 http://farmers-market.org/en/apples
0 https://www.thunderstorm.net/fr/825
0 http://orchestra.example.net/en/concerts
0 https://blog.booksandtea.com/en/reviews
0 http://www.mathematics.edu/en/proofs/2
0 https://m.thewestcoast.com/en/surf
0 http://www.handmade-pottery.net/de/vasen
0 https://translation.example.com/es/374
0 http://www.tionsville.org/en/council
0 https://blog.theresa-reads.net/en/625.html
0 http://transport.example.org/de/612
0 https://www.furthereducation.edu/en/courses
0 http://www.knitting-patterns.com/fr/laine
0 https://ethics.example.net/en/debate
0 http://www.birdwatching.org/en/herons
0 https://www.theironbridge.com/en/history
0 http://blog.chess-problems.net/es/mate
0 https://motorway.example.com/de/stau
0 http://www.earthsciences.edu/en/rocks/8
0 https://www.theweekly.com/fr/culture
0 http://www.localhistory.net/en/parish/31
0 https://www.northernlights.org/en/aurora
0 http://wiki.example.org/en/Main_Page
0 https://www.therapists.org/en/find
0 http://blog.tinyhouse.net/en/plans/6
0 https://stories.example.com/en/148.html
0 http://www.inthegarden.com/de/rosen
"""


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The starting table, with the columns ``url`` and ``label``."""
    line = spark.range(1).select(F.explode(F.split(F.lit(LABELLED_URLS.strip()), "\n")).alias("line"))
    return line.select(F.substring_index("line", " ", -1).alias("url"), F.substring_index("line", " ", 1).cast("double").alias("label"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits, else null.

    A rule such as ``example.org/en/`` fits its host and all subdomains if the path starts with
    the rule's. Of equally long rules the first wins.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def character_grams(host: Column, path: Column) -> Column:
    """All n-grams of the host's words and of the path, told apart; digits count as one character.

    The host's last part and a leading ``www`` or ``m`` say little and are left out.
    """
    name = F.regexp_replace(F.regexp_replace(host, r"\.[^.]*$", ""), r"^(www|m)\.", "")
    host_words = F.regexp_replace(name, "[.-]+", " ")
    return F.concat(*[_grams(part, mark, n) for mark, part in (("h", host_words), ("p", path)) for n in GRAMS])


def _grams(part: Column, mark: str, n: int) -> Column:
    text = F.concat(F.lit(" "), F.regexp_replace(part, "[0-9]+", "0"), F.lit(" "))
    starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))))
    return F.coalesce(F.transform(starts, lambda i: F.concat(F.lit(mark), text.substr(i, F.lit(n)))),
                      F.array().cast("array<string>"))


def train_url_model(labelled: DataFrame, features: int = 2**16, penalty: float = 0.005) -> PipelineModel:
    """Fit the model on the columns ``url`` and ``label`` (1: block). Null labels are left out."""
    rows = labelled.filter("label is not null").select(character_grams(*host_and_path(F.col("url"))).alias("grams"),
                                                       F.col("label").cast("double").alias("label"))
    return Pipeline(stages=[HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
                            LogisticRegression(regParam=penalty, maxIter=50, standardization=False)]).fit(rows)


def judge_urls(pages: DataFrame, model: PipelineModel, allow: Sequence[str], block: Sequence[str], key: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per row of ``pages``: key, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest rule that fits decides, else the model. URLs that are null or have no host are
    judged by the model like any other. Repeated rows give repeated results. Other columns
    are not read.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(key).alias(key), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    judged = model.transform(rows.withColumn("grams", character_grams(F.col("host"), F.col("path"))))
    verdict = (F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow")
               .when(F.col("prediction") == 1.0, "block").otherwise("allow"))
    return judged.select(key, "host", "path", "rule", verdict.alias("verdict"))
