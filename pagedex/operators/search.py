"""Batch AND search over an inverted index, with ranking and result hydration.

A table of logged queries is answered as one Spark job:

1. Valid queries are de-duplicated by ``query_id`` and then reduced to their
   distinct query *strings*, so a query typed by thousands of users is
   evaluated once and joined back to its ids at the end.
2. Each query's terms are looked up in the term statistics; a query with an
   unknown term has no hits. Its rarest term becomes the *pivot*.
3. Candidates are the pivot's ids, as bitmaps of 64 neighbouring ids; they are
   intersected with the same ids of every other term, joined on ``(term,
   word)``. That key spreads evenly, so a very common term is never gathered in
   one task, and the work per query is bounded by its rarest term rather than
   by the sum of all its posting lists.
4. The cut to the lowest ids runs per query string before any article text
   is touched, and extracts are computed once per distinct hit id.

Stored steps are compressed many times over, so Spark takes them for small
tables. Joins whose sides both grow with the log or the articles therefore ask
for a merge join; a broadcast would gather one side in the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagedex.functions.text import (
    DEFAULT_BASE_URL, document_terms, intro_extract, query_pieces, result_url,
    title_slug, valid_query, word_overlap,
)
from pagedex.operators.bitmaps import ids_of_words
from pagedex.session import store

#: A pivot term's rows are dealt into this many shares, so that a very common one is joined by as many tasks.
PIVOT_SHARES = 16

#: Bitmap rows of an index in one share, where queries are matched share by share.
SHARE_ROWS = 500_000

DEFAULT_LIMIT = 20
DEFAULT_SENTENCES = 10


def valid_queries(log: DataFrame) -> DataFrame:
    """``query_id, query`` of valid logged queries; repeated log rows count once."""
    return (log.select("query_id", "query").where(valid_query("query"))
            .dropDuplicates(["query_id"]))


def invalid_queries(log: DataFrame) -> DataFrame:
    """Logged queries rejected before searching: ``query_id, query, reason``."""
    q = F.col("query")
    reason = F.when(q.isNull(), "null").when(q == "", "empty").otherwise("blank")
    return (log.select("query_id", "query").where(~F.coalesce(valid_query("query"), F.lit(False)))
            .dropDuplicates(["query_id"]).withColumn("reason", reason))


def query_keys(valid: DataFrame, analyze: bool = False) -> DataFrame:
    """Distinct query strings with their search terms: ``query, terms, n_terms``.

    ``valid`` may hold repeated query ids (only distinct strings are kept), so
    the valid rows of the raw log can be passed to start this branch without
    waiting for the per-id de-duplication.

    Unanalyzed (the default), the terms are the distinct pieces of the query
    split on single spaces, so case, stop words, punctuation and empty pieces
    are kept and simply find nothing. With ``analyze=True`` the query is
    tokenized like a document.
    """
    terms = F.array_distinct(document_terms("query")) if analyze else query_pieces("query")
    return (valid.select("query").distinct()
            .select("query", terms.alias("terms"))
            .select("query", "terms", F.size("terms").cast("int").alias("n_terms")))


def query_terms(valid: DataFrame) -> DataFrame:
    """One row per valid query and distinct piece: ``query_id, term, n_terms``."""
    pieces = query_pieces("query")
    return valid.select("query_id", F.explode(pieces).alias("term"),
                        F.size(pieces).cast("int").alias("n_terms"))


def term_df_from_pairs(pairs: DataFrame) -> DataFrame:
    """``term, df`` from distinct postings."""
    return pairs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def _query_plans(keys: DataFrame, term_df: DataFrame) -> DataFrame:
    """``query, pivot, others`` for query strings whose terms are all in the index.

    The pivot is the query's rarest term; ``others`` are its remaining terms.
    """
    qt = keys.where(F.col("n_terms") > 0).select("query", "n_terms", F.explode("terms").alias("term"))
    found = qt.join(term_df.hint("merge"), "term")
    return (found.groupBy("query", "n_terms")
            .agg(F.count(F.lit(1)).alias("n_found"), F.min(F.struct("df", "term")).alias("_p"),
                 F.collect_list("term").alias("_all"))
            .where(F.col("n_found") == F.col("n_terms"))
            .select("query", F.col("_p.term").alias("pivot"),
                    F.array_remove("_all", F.col("_p.term")).alias("others")))


def _numbered(plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``plans`` with a number for each query string, and ``query, number``.

    The many rows between plan and result carry the short number.
    """
    plans = store(plans.withColumn("number", F.monotonically_increasing_id()))
    return plans.drop("query").withColumnRenamed("number", "query"), plans.select("query", "number")


def _named(found: DataFrame, names: DataFrame) -> DataFrame:
    """``found`` with the query strings in place of their numbers."""
    return found.withColumnRenamed("query", "number").join(names.hint("merge"), "number").drop("number")


def _spread(plans: DataFrame) -> DataFrame:
    """Each query plan once for every share of its pivot's rows, see :data:`PIVOT_SHARES`."""
    return plans.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(PIVOT_SHARES - 1))))


def _share(word: str = "word"):
    return F.pmod(F.col(word), F.lit(PIVOT_SHARES)).cast("int").alias("_share")


def _candidates(plans: DataFrame, words: DataFrame, *more: str) -> DataFrame:
    """``query, word, bits, others``: the ids of each query's pivot, with the columns ``more`` of the plans."""
    of_pivot = words.select(F.col("term").alias("pivot"), "word", "bits", _share())
    return _spread(plans).join(of_pivot.hint("merge"), ["pivot", "_share"]).select("query", "word", "bits", "others", *more)


def _verified(cand: DataFrame, words: DataFrame) -> DataFrame:
    """What is left of the candidates in every one of their ``others`` terms: ``query, word, bits``.

    Each candidate row is joined with the same 64 ids of every other term, on
    ``(term, word)``, a key that spreads evenly whatever the term, and the
    bitmaps that meet are intersected.
    """
    single = cand.where(F.size("others") == 0).select("query", "word", "bits")
    probes = cand.where(F.size("others") > 0).select(
        "query", "word", "bits", F.size("others").alias("_k"), F.explode("others").alias("term"))
    met = probes.join(words.withColumnRenamed("bits", "_own").hint("merge"), ["term", "word"])
    shared = (met.groupBy("query", "word", "_k")
              .agg(F.count(F.lit(1)).alias("_n"), F.bit_and(F.col("bits").bitwiseAND(F.col("_own"))).alias("bits"))
              .where((F.col("_n") == F.col("_k")) & (F.col("bits") != 0)).select("query", "word", "bits"))
    return single.unionByName(shared)


def _matched_in_shares(plans: DataFrame, words: DataFrame, of_query: list | None = None, *more: str) -> DataFrame:
    """All hits of each query, ``query, word, bits``, or the aggregates ``of_query`` over them, stored.

    The candidates of all queries together can be far more than log and index.
    They are therefore never moved: the index is dealt out by ids, each share of
    ids gets a copy of the query plans, and one task finds and counts the hits
    of a share. Spark joins such shares in place if it may match them by some
    of the join's columns. Both joins leave out rows without term or word; as
    none are left here, Spark deals out the index once for the two of them.
    """
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    conf, n = words.sparkSession.conf, max(PIVOT_SHARES, words.count() // SHARE_ROWS)
    index = words.where("term is not null and word is not null").withColumn("share", F.pmod("word", F.lit(n)).cast("int")).repartition(4 * n, "share")
    dealt = plans.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).repartition(4 * n, "share")
    cand = dealt.join(index.withColumnRenamed("term", "pivot").hint("shuffle_hash"), ["share", "pivot"])
    probes = cand.select("query", *more, "share", "word", "bits", F.size("others").alias("_k"), F.explode_outer("others").alias("term"))
    met = probes.join(index.withColumnRenamed("bits", "_own").hint("shuffle_hash"), ["share", "term", "word"], "left")
    own = F.when(F.col("_k") == 0, F.col("bits")).otherwise(F.coalesce("_own", F.lit(0)))
    hits = met.groupBy("query", *more, "share", "word").agg(F.bit_and(F.col("bits").bitwiseAND(own)).alias("bits")).where(F.col("bits") != 0)
    before = conf.get(setting)
    conf.set(setting, "false")
    try:
        return store(hits.groupBy("query", *more).agg(*of_query) if of_query else hits.select("query", "word", "bits"))
    finally:
        conf.set(setting, before)


def hit_words(keys: DataFrame, words: DataFrame, term_df: DataFrame) -> DataFrame:
    """The hits of each query string as bitmaps: ``query, word, bits``. See :func:`and_hits`."""
    plans, names = _numbered(_query_plans(keys, term_df))
    return _named(_matched_in_shares(plans, words), names)


def and_hits(keys: DataFrame, words: DataFrame, term_df: DataFrame) -> DataFrame:
    """``query, id`` for every page holding all terms of each query string.

    ``keys``: ``query, terms, n_terms``; ``words``: the postings as
    :func:`~pagedex.operators.bitmaps.bitmap_words`; ``term_df``: ``term, df``
    for the same index. A query with no terms or with any unknown term has no
    hits.
    """
    return ids_of_words(hit_words(keys, words, term_df), "query")


def lowest_and_hits(keys: DataFrame, words: DataFrame, term_df: DataFrame,
                    n: int = 20, first_pass: int = 2) -> DataFrame:
    """``query, id, rank``: the ``n`` lowest hits of each query string, exactly.

    Equal to ``lowest_hits(and_hits(...), n)``, with work bounded for queries
    whose terms are all very common. A query's candidates are its
    pivot term's ids, so its lowest candidates are the lowest ids of
    that term. Pass one takes the ``n * first_pass`` lowest bitmap rows of
    every pivot term once (each task keeps at most that many per term before
    the shuffle) and verifies them for each query. A query is finished when
    that yields ``n`` hits or when its pivot has no more ids: its ``n`` lowest
    hits are then among them. Pass two builds and verifies the remaining
    candidates of the unfinished queries only. Queries whose terms are all
    common thus cost a bounded number of probes instead of their whole posting
    lists. The steps between are stored, as each is read several times.
    """
    plans, names = _numbered(_query_plans(keys, term_df))
    size = n * first_pass
    pivots = plans.select(F.col("pivot").alias("term")).distinct()
    order = Window.partitionBy("term").orderBy("word")
    heads = (words.join(pivots.hint("merge"), "term", "left_semi").withColumn("pos", F.row_number().over(order))
             .where(F.col("pos") <= size + 1))
    first = store(plans.join(heads.withColumnRenamed("term", "pivot").hint("merge"), "pivot"))
    hits = store(_verified(first.where(F.col("pos") <= size).select("query", "word", "bits", "others"), words))
    found = hits.groupBy("query").agg(F.sum(F.bit_count("bits")).alias("_h"))
    longer = first.where(F.col("pos") > size).select("query")
    last = first.where(F.col("pos") == size).select("query", F.col("word").alias("_last"))
    unfinished = store(last.join(longer.hint("merge"), "query", "left_semi").join(found.hint("merge"), "query", "left")
                       .where(F.coalesce("_h", F.lit(0)) < n).select("query", "_last"))
    if not unfinished.isEmpty():
        rest = _candidates(plans.join(unfinished.hint("merge"), "query"), words, "_last")
        rest = rest.where(F.col("word") > F.col("_last")).drop("_last")
        hits = hits.unionByName(_verified(rest, words))
    return _named(lowest_hits(ids_of_words(hits, "query"), n), names).select("query", "id", "rank")


def lowest_hits(hits: DataFrame, n: int | None = DEFAULT_LIMIT, key: str = "query") -> DataFrame:
    """Rank hits per ``key`` by numeric id and keep the ``n`` lowest (all if ``None``)."""
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy("id")).cast("long"))
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def hydrate(hits: DataFrame, arts: DataFrame, n_sentences: int = DEFAULT_SENTENCES) -> DataFrame:
    """Attach ``title`` and ``extract`` to hits; hits without an article row are dropped.

    Extracts are computed once per distinct hit id, from the articles whose id
    was hit, never for the whole corpus.
    """
    hit_ids = hits.select("id").distinct()
    docs = (arts.join(hit_ids.hint("merge"), "id", "left_semi")
            .select("id", "title", intro_extract("text", n_sentences).alias("extract")))
    return hits.join(docs.hint("merge"), "id")


# Width of the id ranges that split one query's hits when every hit is ranked.
RANK_BUCKET_IDS = 1 << 20


def rank_in_buckets(df: DataFrame, key: str, order: list[str], buckets: list) -> DataFrame:
    """``row_number`` per ``key`` by ``order``, computed without gathering a key in one task.

    ``buckets`` are columns that never decrease along ``order`` (a coarse
    version of it). Rows are counted per ``(key, bucket)`` with map-side
    combining; a window over those counts (one row per bucket) gives each
    bucket's offset; a window inside each ``(key, bucket)`` gives the rank
    within it. A key holding a large share of the rows is thus spread over
    as many tasks as it has buckets.
    """
    names = [f"_b{i}" for i in range(len(buckets))]
    b = df.select("*", *[c.alias(n) for c, n in zip(buckets, names)])
    counts = b.groupBy(key, *names).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, *names, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = b.withColumn("_r", F.row_number().over(Window.partitionBy(key, *names).orderBy(*order)))
    return (local.join(offsets, [key, *names])
            .withColumn("rank", (F.col("_off") + F.col("_r")).cast("long"))
            .drop("_off", "_r", *names))


def rank_results(hydrated: DataFrame, extract_match: str = "title",
                 base_url: str = DEFAULT_BASE_URL, bucketed: bool = False) -> DataFrame:
    """Three-tier ranking of hydrated hits of each query string.

    Tier 0: the title shares a word with the query. Tier 1: the extract shares
    a word with the title (``extract_match="title"``) or with the query
    (``extract_match="query"``). Tier 2: the rest. Ranked by tier, then id.
    With ``bucketed=True`` (for uncut hit lists) the ranking is spread over
    id ranges, see :func:`rank_in_buckets`.
    """
    other = F.col("title") if extract_match == "title" else F.col("query")
    tier = (F.when(F.coalesce(word_overlap("title", "query"), F.lit(False)), 0)
            .when(F.coalesce(word_overlap(other, "extract"), F.lit(False)), 1)
            .otherwise(2).cast("int"))
    tiered = hydrated.withColumn("tier", tier)
    if bucketed:
        ranked = rank_in_buckets(tiered, "query", ["tier", "id"],
                                 [F.col("tier"), F.floor(F.col("id") / F.lit(RANK_BUCKET_IDS))])
    else:
        w = Window.partitionBy("query").orderBy("tier", "id")
        ranked = tiered.withColumn("rank", F.row_number().over(w).cast("long"))
    return (ranked
            .select("query", "rank", "tier", "id", "title", "extract",
                    title_slug("title").alias("title_url"),
                    result_url("title", "id", base_url).alias("url")))


def per_query_id(valid: DataFrame, by_query: DataFrame, rows: int = 10_000) -> DataFrame:
    """Join results computed per query string back to every query id holding it.

    A string that more than ``rows`` ids and a thousandth of the log hold is
    dealt over several join keys, each with its own copy of the string's
    results. There are fewer than 1,000 such strings, so they are broadcast.
    """
    share = F.greatest(F.lit(rows), valid.agg(F.count("*")).scalar() / 1000)
    often = valid.groupBy("query").agg(F.count("*").alias("n")).where(F.col("n") > share)
    often = F.broadcast(often.select("query", F.ceil(F.col("n") / share).cast("int").alias("keys")))
    keys = F.coalesce("keys", F.lit(1))
    ids = valid.join(often, "query", "left").withColumn("key", F.pmod(F.xxhash64("query_id"), keys).cast("int")).drop("keys")
    results = by_query.join(often, "query", "left").withColumn("key", F.explode(F.sequence(F.lit(0), keys - 1))).drop("keys")
    return ids.join(results.hint("merge"), ["query", "key"]).drop("query", "key")


def ranked_search(valid: DataFrame, words: DataFrame, term_df: DataFrame, arts: DataFrame,
                  limit: int | None = DEFAULT_LIMIT, analyze: bool = False,
                  extract_match: str = "title", n_sentences: int = DEFAULT_SENTENCES,
                  base_url: str = DEFAULT_BASE_URL, keys: DataFrame | None = None) -> DataFrame:
    """Ranked batch search: ``query_id, rank, tier, id, title, extract, title_url, url``.

    ``keys`` (from :func:`query_keys`) defaults to the distinct strings of
    ``valid``. Limited searches verify a bounded number of candidates first,
    see :func:`lowest_and_hits`.
    """
    keys = keys if keys is not None else query_keys(valid, analyze=analyze)
    if limit is None:
        hits = and_hits(keys, words, term_df)
    else:
        hits = lowest_and_hits(keys, words, term_df, limit).drop("rank")
    ranked = rank_results(hydrate(hits, arts, n_sentences), extract_match, base_url, bucketed=limit is None)
    return per_query_id(valid, ranked).select(
        "query_id", "rank", "tier", "id", "title", "extract", "title_url", "url")


def hit_counts(keys: DataFrame, words: DataFrame, term_df: DataFrame) -> DataFrame:
    """``query, n_terms, n_hits`` for every query string, zero when it has no hits.

    Hits are counted in the bitmaps; no row is made for each. See
    :func:`and_hits` for the arguments.
    """
    plans, names = _numbered(_query_plans(keys, term_df))
    counts = _named(_matched_in_shares(plans, words, [F.sum(F.bit_count("bits").cast("long")).alias("n_hits")]), names)
    return (keys.join(counts.hint("merge"), "query", "left")
            .select("query", "n_terms", F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_hits")))


def unknown_terms(keys: DataFrame, term_df: DataFrame) -> DataFrame:
    """``query, unknown_terms``: each query string's pieces absent from the index, sorted."""
    qt = keys.select("query", F.explode("terms").alias("term"))
    missing = qt.join(term_df.select("term"), "term", "left_anti")
    return missing.groupBy("query").agg(F.sort_array(F.collect_set("term")).alias("unknown_terms"))


def zero_hit_queries(valid: DataFrame, keys: DataFrame, hits: DataFrame, term_df: DataFrame) -> DataFrame:
    """Valid queries without hits and why: ``query_id, query, reason, unknown_terms``."""
    empty = keys.join(hits.select("query").distinct(), "query", "left_anti").select("query")
    unk = unknown_terms(keys, term_df)
    rows = (empty.join(unk, "query", "left")
            .select("query",
                    F.when(F.col("unknown_terms").isNotNull(), "unknown_term")
                    .otherwise("no_common_page").alias("reason"),
                    F.coalesce("unknown_terms", F.array().cast("array<string>")).alias("unknown_terms")))
    return valid.join(rows, "query").select("query_id", "query", "reason", "unknown_terms")


def lost_hits_from_cap(keys: DataFrame, words: DataFrame, term_df: DataFrame, limits: DataFrame) -> DataFrame:
    """Per query string, hits that capping each term's posting list would hide.

    ``limits``: ``term, max_kept_id`` for the terms the cap shortens. A capped
    list is a prefix of the sorted list, so a hit survives exactly when its id
    is at most the smallest ``max_kept_id`` among the query's terms. Queries
    without such a term lose nothing and are not searched.
    Returns ``query, n_full, n_capped, first_lost_id`` for queries losing hits.
    """
    least = (keys.select("query", F.explode("terms").alias("term"))
             .join(limits, "term").groupBy("query").agg(F.min("max_kept_id").alias("max_kept")))
    plans, names = _numbered(_query_plans(keys.join(least.hint("merge"), "query", "left_semi"), term_df).join(least.hint("merge"), "query"))
    last = F.shiftright("max_kept", 6)
    # The bitmap that holds the last kept id is cut behind it.
    behind = F.expr("shiftleft(-2L, cast(max_kept & 63 as int))")
    lost = F.when(F.col("word") > last, F.col("bits")).when(F.col("word") == last, F.col("bits").bitwiseAND(behind)).otherwise(F.lit(0))
    counts = _matched_in_shares(plans, words, [
        F.sum(F.bit_count("bits").cast("long")).alias("n_full"),
        F.sum(F.bit_count(lost).cast("long")).alias("n_lost"),
        F.min(F.when(lost != 0, F.struct("word", lost.alias("bits")))).alias("first")], "max_kept")
    rows = counts.where(F.col("n_lost") > 0).select("query", "n_full", (F.col("n_full") - F.col("n_lost")).alias("n_capped"), "first.*")
    first = ids_of_words(rows, "query", "n_full", "n_capped").groupBy("query", "n_full", "n_capped").agg(F.min("id").alias("first_lost_id"))
    return _named(first, names)


def query_term_stats(valid: DataFrame, term_df: DataFrame) -> DataFrame:
    """``term, n_queries, df`` for every distinct piece of the valid logged queries.

    ``n_queries`` counts the query ids using the piece; ``df`` is its
    document frequency in the index, null when no article holds it.
    Aggregating by piece combines per task, so the hot query's pieces do not
    gather in one task.
    """
    pieces = valid.select("query_id", F.explode(query_pieces("query")).alias("term"))
    uses = pieces.groupBy("term").agg(F.count(F.lit(1)).cast("long").alias("n_queries"))
    return uses.join(term_df, "term", "left").select("term", "n_queries", F.col("df").cast("long").alias("df"))


def popular_queries(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-null query strings: ``rank, query, n_queries, n_sessions``.

    Each query id counts once; ties are broken by the query string in code
    point order.
    """
    per_id = log.where(F.col("query").isNotNull()).dropDuplicates(["query_id"])
    counts = per_id.groupBy("query").agg(
        F.count(F.lit(1)).alias("n_queries"), F.countDistinct("session_id").alias("n_sessions"))
    top = counts.orderBy(F.desc("n_queries"), F.asc("query")).limit(k)
    w = Window.orderBy(F.desc("n_queries"), F.asc("query"))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "query", "n_queries", "n_sessions")


def lookup(pairs: DataFrame, arts: DataFrame, q: str, n: int = DEFAULT_LIMIT) -> DataFrame:
    """Answer one literal query: ``rank, id, title`` of its ``n`` lowest matching ids.

    The terms become an ``IN`` filter on the postings, which reaches the
    Parquet scan when the postings are read from a stored index.
    """
    if q is None or not q.strip(" \t\n\r\f\x0b"):
        raise ValueError("query must hold a non-space character")
    terms = sorted(set(q.split(" ")))
    hits = (pairs.where(F.col("term").isin(terms)).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == len(terms)).select("id"))
    first = hits.orderBy("id").limit(n)
    w = Window.orderBy("id")
    return (first.join(arts.select("id", "title"), "id")
            .select(F.row_number().over(w).cast("long").alias("rank"), "id", "title"))
