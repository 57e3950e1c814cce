"""Links between articles, and the importance that they pass on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pagedex.functions.text import upper_first
from pagedex.session import store

#: Share of an article's importance that its links pass on.
DAMPING = 0.85
#: Greatest relative change of any article in the last round; what is still missing is below six times as much.
TOLERANCE = 0.001


def article_links(arts: DataFrame) -> DataFrame:
    """``id, to``: distinct links between different articles.

    A link's target is the part before any ``|`` or ``#``, trimmed. It leads to
    the article titled exactly so or else with its first letter upper-cased; of
    several, to the lowest id. Links to no article are left out.
    """
    found = F.regexp_extract_all("text", F.lit("\\[\\[([^\\[\\]]+)\\]\\]"), F.lit(1))
    links = arts.select("id", F.explode(F.array_distinct(F.transform(found, lambda x: F.trim(F.regexp_extract(x, "^[^|#]*", 0))))).alias("target"))
    titles = arts.where("title is not null").groupBy("title").agg(F.min("id").alias("to"))
    # Targets are resolved once each, as popular ones occur in many articles.
    targets = links.select("target").distinct().withColumn("other", upper_first("target"))
    exact = titles.select(F.col("title").alias("target"), F.col("to").alias("exact"))
    capital = titles.select(F.col("title").alias("other"), F.col("to").alias("capital"))
    known = targets.join(exact, "target", "left").join(capital, "other", "left").select("target", F.coalesce("exact", "capital").alias("to"))
    return links.join(known, "target").where(F.col("id") != F.col("to")).select("id", "to").distinct()


def link_importance(arts: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``id, title, n_links_in, importance`` of every article; importances sum to 1.

    Articles share the importance they hold among those they link to. What
    pages without links hold goes to all articles alike, which only scales the
    result, so it is left out of the rounds and made up for at the end. Each
    round adds what travels over one more link and is stored.
    """
    pages = store(arts.select("id", "title"))
    links = store(article_links(arts))
    out = links.groupBy("id").agg((F.lit(DAMPING) / F.count("*")).alias("share"))
    edges = store(links.join(out, "id"))
    state = pages.select("id", F.lit(1.0).alias("new"), F.lit(1.0).alias("total"))
    change = 1.0
    while change > tolerance:
        moved = edges.join(state.where(F.col("new") > 0).select("id", "new"), "id").groupBy(F.col("to").alias("id")).agg(F.sum(F.col("share") * F.col("new")).alias("more"))
        more = F.coalesce("more", F.lit(0.0))
        seen = Observation()
        step = state.select("id", "total").join(moved, "id", "left").select("id", more.alias("new"), (F.col("total") + more).alias("total"))
        state = store(step.observe(seen, F.max(F.col("new") / F.col("total")).alias("change")))
        change = seen.get["change"] or 0.0
    all_of_it = state.agg(F.sum("total")).scalar()
    links_in = links.groupBy(F.col("to").alias("id")).agg(F.count("*").alias("n"))
    return pages.join(state, "id").join(links_in, "id", "left").select("id", "title", F.coalesce("n", F.lit(0)).cast("long").alias("n_links_in"), (F.col("total") / all_of_it).alias("importance"))
