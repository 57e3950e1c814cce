"""Allow or block page addresses by rules and, where none fits, by a trained model.

The model is a logistic regression on hashed character n-grams of the host and
the path. It learns from a small table of labelled addresses, so a new kind of
unwanted site needs a few examples, not code.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagedex.llm.frames import measure_texts, read
from pagedex.llm.tokens import mix, text_bytes

ALLOW, BLOCK = "allow", "block"
#: Host, path prefix and verdict.
RULES = (("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW))

#: Without a rule, only clear evidence blocks an address.
BLOCK_SCORE = 0.7
SIZES = (3, 4, 5)
WEIGHTS = 1 << 16

#: Made-up addresses of sites that a text corpus is better off without: gambling, medicines, adult, pirated, fraudulent and advertising ones.
UNWANTED = (
    "royal-casino.example/roulette", "www.onlinecasino24.example/bonus", "luckyslots.example/jackpot", "pokerstakes.example/sign-up", "sportsbetting-odds.example/live", "bingo-bonus.example/free-spins", "casinobonus.example", "bet365days.example/wager",
    "buy-viagra-online.example/order", "discountpharmacy.example/no-prescription", "dietpills.example/order-now", "cheapmeds.example/tablets", "pillshop.example/cialis", "slimming-pills.example/buy", "cheap-steroids.example/shop",
    "xxxvideos.example/hot", "adult-webcams.example/live", "freeporn.example/watch", "sexdating.example/singles", "escort-girls.example/nude",
    "crackedsoftware.example/keygen", "warez-download.example/full-crack", "torrent-movies.example/free-download", "serialkeys.example/activation",
    "replica-watches.example/cheap", "payday-loans.example/apply", "bitcoin-doubler.example/invest", "win-a-phone.example/claim-prize", "getrichquick.example/earn-money", "free-giftcards.example/winner",
    "adserver.example/banner", "ads.clicktracking.example/pixel", "popup-ads.example/click", "tracking-pixel.example/collect", "banner-ads.example/serve",
    "spamlinks.example/backlinks", "buy-backlinks.example/seo", "linkfarm.example/directory", "spam-blog.example/auto-posts", "cheap-traffic.example/buy-clicks",
)
#: Made-up addresses of ordinary sites.
ORDINARY = (
    "www.citylibrary.example/catalogue", "gardening-notes.example/roses", "morningpost.example/world", "physics.university.example/research", "docs.webframework.example/install", "weather.example/forecast",
    "kitchen-recipes.example/tarte", "museum.example/exhibitions", "cycling-forum.example/threads", "hospital.example/visiting-hours", "encyclopedia.example/wiki/River", "travelguide.example/madrid",
    "theatre.example/programme", "primaryschool.example/timetable", "www.government.example/services/tax", "sciencejournal.example/volume/12", "orchestra.example/concerts", "footballclub.example/results",
    "parliament.example/debates", "bookshop.example/fiction", "bakery.example/bread", "maps.example/region", "m.railway.example/stations", "blog.knitting.example/patterns",
    "chess-players.example/openings", "birdwatching.example/species", "farmersmarket.example/vegetables", "photography.example/landscapes", "dictionary.example/words", "opensource.example/projects",
    "astronomy.example/planets", "history-archive.example/letters", "architecture.example/bridges", "lawfirm.example/contracts", "localnews.example/council", "mountain-huts.example/walks",
    "dentist.example/appointments", "shipping-company.example/freight", "choir.example/rehearsals", "watercolour.example/painting", "veterinary.example/cats", "insurance.example/claims",
    "translation.example/languages", "computer-club.example/meetings", "foodblog.example/soups", "m.cinema.example/films", "poetry.example/poems", "carpentry.example/tools", "furniture.example/tables", "charity.example/donate",
    "lakes-and-rivers.example/fishing", "horses.example/riding", "potatoes.example/harvest", "islands.example/ferries", "glasshouse.example/seeds", "churches.example/organs", "tomatoes.example/sauces", "warehouses.example/storage",
    "evolution.example/fossils", "volunteers.example/projects", "economics.example/lectures", "lightning.example/storms", "highschool.example/students", "clothes.example/sewing", "shoes.example/repairs", "heritage.example/monuments",
    "chemistry.example/elements", "electricity.example/meters", "wildlife.example/wolves", "airport.example/arrivals", "guitar-lessons.example/chords", "mathematics.example/proofs", "philosophy.example/essays", "nursing.example/training",
    "coffee.example/roasting", "pottery.example/glazes", "skating.example/rinks", "engineering.example/turbines", "newspaper.example/archive", "cheese.example/dairies", "camping.example/tents", "bicycles.example/wheels",
)
#: Paths found on sites of either kind; they teach the model that such paths say nothing.
COMMON_PATHS = ("", "/", "/index.html", "/about", "/contact", "/news/2021/04/12", "/page/3", "/article/58213.html", "/en/", "/category/item-7")


def labelled_addresses() -> tuple[list[str], list[bool]]:
    """The examples above with their own and the common paths, and whether each is unwanted."""
    rows = [(address, unwanted) for examples, unwanted in ((UNWANTED, True), (ORDINARY, False)) for address in examples]
    rows += [(address.partition("/")[0] + path, unwanted) for address, unwanted in rows for path in COMMON_PATHS]
    return [address for address, _ in rows], [unwanted for _, unwanted in rows]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``rule, verdict`` of the longest rule for the host or a domain above it and the path's beginning, else null."""
    cases = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
        for h, p, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and weight number of every n-gram of each address."""
    data, offsets = text_bytes(column)
    limit = np.repeat(offsets[1:], np.diff(offsets))
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    found = []
    for size in SIZES:
        starts = np.flatnonzero(np.arange(len(data)) + size <= limit)
        code = np.full(len(starts), size, np.uint64)
        for k in range(size):
            code = code << np.uint64(8) | data[starts + k]
        found.append((rows[starts], (mix(code) % np.uint64(WEIGHTS)).astype(np.int64)))
    return np.concatenate([r for r, _ in found]), np.concatenate([f for _, f in found])


def _logits(weights: np.ndarray, column: pa.Array) -> np.ndarray:
    rows, features = _features(column)
    n = np.maximum(np.bincount(rows, minlength=len(column)), 1)
    return np.bincount(rows, weights[features], len(column)) / np.sqrt(n) + weights[-1]


def fit(addresses: Sequence[str], unwanted: Sequence[bool], steps: int = 1500, rate: float = 4.0, penalty: float = 2e-5) -> np.ndarray:
    """Logistic-regression weights for host-and-path strings; the last one is the base rate's."""
    column, y = pa.array(addresses, pa.string()), np.array(unwanted, float)
    rows, features = _features(column)
    scale = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=len(y)), 1))
    weights = np.zeros(WEIGHTS + 1)
    for _ in range(steps):
        miss = y - 1 / (1 + np.exp(-_logits(weights, column)))
        weights[:-1] += rate * (np.bincount(features, (miss * scale)[rows], WEIGHTS) / len(y) - penalty * weights[:-1])
        weights[-1] += rate * miss.mean()
    return weights


def judge_urls(pages: DataFrame, weights: np.ndarray, key: str = "page_id", url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per page: ``key, host, path, rule, verdict, score``.

    The longest fitting rule decides. Without one, an address is blocked when
    the model finds it unwanted with a ``score`` (null for addresses without
    host and path, which are allowed) of at least :data:`BLOCK_SCORE`.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.struct(F.col(key).alias("key"), host.alias("host"), path.alias("path")).alias("page"), F.concat(host, path).alias("address"))

    def score(column):
        return [pa.array(1 / (1 + np.exp(-_logits(shared.value, column))), mask=np.diff(text_bytes(column)[1]) == 0)]

    scored = measure_texts(parts, score, "score double", "page", "address")
    rule = matching_rule(F.col("page.host"), F.col("page.path"), rules)
    return scored.withColumn("rule", rule).select(
        F.col("page.key").alias(key), "page.host", "page.path", F.col("rule.rule").alias("rule"),
        F.coalesce("rule.verdict", F.when(F.col("score") >= BLOCK_SCORE, BLOCK).otherwise(ALLOW)).alias("verdict"), "score",
    )


def url_verdicts(spark, folder: str) -> DataFrame:
    """Verdict on every crawled page's address: ``page_id, host, path, rule, verdict, score``."""
    weights = fit(*labelled_addresses())
    return judge_urls(read(spark, folder, "pages"), weights)
