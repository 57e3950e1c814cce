"""Score texts with a hierarchical Pitman-Yor language model of the whole corpus.

Restaurants form three levels. Every document is one, in which later uses of a
word mostly repeat the earlier ones. A use that repeats none is drawn from the
restaurant of its context, the word before it, and that from the corpus. Every
word has a context restaurant.

The tables of one level are the customers of the next. Their numbers are sampled
by Gibbs sweeps: given the parents' current distributions each use of a word is
seated anew in its document, then in its context, and the seating gives the
corpus its next counts. Scores use the average over the last sweeps.

The seat of a use depends on the word, the word before it and how often the
document used the word earlier, so the corpus is gathered as counts of these,
which tasks sum up before anything is shuffled. Each word's sweeps then run
where its counts are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagedex.llm.frames import in_fold, read, store
from pagedex.llm.tokens import Words, blocks, mix, split_words

#: Pitman-Yor discount and strength of documents, contexts and the corpus.
DOCUMENT, CONTEXT, CORPUS = (0.8, 100.0), (0.8, 10.0), (0.6, 100.0)
SWEEPS, BURN_IN = 12, 4
#: Additive smoothing of the plain unigram score.
ALPHA = 0.1
#: Words, and pairs of a context and a word, that are sent to every task, the most frequent ones; all others are joined.
SHARED_WORDS = 300_000
#: Counts that a task sums up or seats together.
BATCH_COUNTS = 500_000
#: The token that ends every text.
END = np.uint64(1)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each text, words with A-Z in lower case and one end, and each text's first."""
    words: Words = split_words(column, lower=True)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _uses(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens in the order of text and word, where each text's run of a word begins in it, and the runs' lengths."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((tokens, rows))
    new = np.ones(len(order), bool)
    new[1:] = (tokens[order][1:] != tokens[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    begins = np.flatnonzero(new)
    return order, begins, np.diff(np.append(begins, len(order)))


def _earlier(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How often its text has used each token before."""
    order, begins, uses = _uses(tokens, first)
    earlier = np.zeros(len(tokens), np.int64)
    earlier[order] = np.arange(len(order)) - np.repeat(begins, uses)
    return earlier


def _previous(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; a text begins after the end of another."""
    return np.concatenate(([END], tokens[:-1]))


def _pairs(previous: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of words together with the words before them."""
    return mix(previous * np.uint64(3) + words)


def _summed(word: np.ndarray, context: np.ndarray, earlier: np.ndarray, uses: np.ndarray) -> list[np.ndarray]:
    """The distinct rows of the first three columns, with the sums of the last."""
    by = np.lexsort((earlier, context, word))
    word, context, earlier = word[by], context[by], earlier[by]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (context[1:] != context[:-1]) | (earlier[1:] != earlier[:-1])
    at = np.flatnonzero(new)
    return [word[at], context[at], earlier[at], np.add.reduceat(uses[by], at)]


def word_uses(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word follows each other word: ``word, context, earlier, uses``.

    Every use in every text counts, with the word before it as its ``context``.
    Uses are counted apart by how often their text used the word ``earlier``.
    Each task sums up its counts, so other tasks may have more for the same
    word, context and earlier uses. Null texts hold the end token alone.
    """

    def run(batches):
        def batch(parts):
            return pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(*map(np.concatenate, zip(*parts, strict=True)))], names=["word", "context", "earlier", "uses"])

        parts, waiting = [], 0
        for block in blocks(batches):
            tokens, first = _tokens(block.column(0))
            parts.append(_summed(tokens.view(np.int64), _previous(tokens).view(np.int64), _earlier(tokens, first).astype(np.int32), np.ones(len(tokens), np.int64)))
            waiting += len(parts[-1][0])
            if waiting >= 4 * BATCH_COUNTS:
                yield batch(parts)
                parts, waiting = [], 0
        if parts:
            yield batch(parts)

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "word long, context long, earlier int, uses long")


def _sit(customers: np.ndarray, chance: np.ndarray, discount: float, strength: np.ndarray, draws: np.random.Generator) -> np.ndarray:
    """Sample the number of tables at which restaurants seat ``customers`` each for a word of this chance.

    Customers come one by one at first, and later in parties of a sixteenth of
    those seated, which all see the tables that stood before them.
    """
    tables = np.minimum(customers, 1).astype(float)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        party = max(1, seated // 16)
        fresh = (strength[active] + discount * tables[active]) * chance[active]
        coming = np.minimum(party, customers[active] - seated)
        tables[active] += draws.binomial(coming, fresh / (fresh + seated - discount * np.minimum(tables[active], seated)))
        seated += party
        active = active[customers[active] > seated]
    return tables


def _seat_words(rows: pa.RecordBatch, total: int) -> pa.RecordBatch:
    """Seat the words of ``rows``, which are sorted by word and context; see ``seat``."""
    word, context, earlier, uses, guests, dishes, whole = (rows.column(k).to_numpy() for k in range(7))
    new_word = np.ones(len(word), bool)
    new_word[1:] = word[1:] != word[:-1]
    new = new_word.copy()
    new[1:] |= context[1:] != context[:-1]
    pair, of = np.cumsum(new) - 1, (np.cumsum(new_word) - 1)[new]
    discount, strength = CONTEXT
    weight, room = strength + discount * dishes[new], guests[new] + strength
    # Seeded by the data, so a task that runs again draws the same seats.
    draws = np.random.Generator(np.random.PCG64(int(np.bitwise_xor.reduce(mix(word.view(np.uint64)[new] ^ mix(context.view(np.uint64)[new]))))))
    count = np.bincount(pair, uses).astype(np.int64)
    customers = np.bincount(pair, np.where(earlier == 0, uses, 0))
    tables = np.minimum(customers, 1)
    # Contexts are in the order of their hashes, so a part of a word's contexts is a fair sample of all.
    scale = whole[new_word] / np.bincount(of, count)
    # As in the scores, a document has one table for a word that it used before; first uses are always passed on.
    again, sums = np.maximum(earlier - DOCUMENT[0], 0), np.zeros((2, len(of)))
    for sweep in range(SWEEPS):
        corpus = np.minimum(np.maximum(np.bincount(of, tables) * scale - CORPUS[0], 0.1) / (total + CORPUS[1]), 1)[of]
        chance = np.minimum((customers - discount * tables + weight * corpus) / room, 1)
        fresh = (DOCUMENT[1] + DOCUMENT[0]) * chance[pair]
        customers = np.bincount(pair, draws.binomial(uses, fresh / (fresh + again)))
        tables = _sit(customers.astype(np.int64), corpus, discount, weight, draws)
        if sweep >= BURN_IN:
            sums += (customers, tables)
    customers, tables = sums / (SWEEPS - BURN_IN)
    keys = _pairs(context.view(np.uint64)[new], word.view(np.uint64)[new]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (word[new], context[new], keys, count, customers, tables)], names=["word", "context", "key", "count", "customers", "tables"])


def seat(counts: DataFrame) -> DataFrame:
    """Sample the context and corpus restaurants from ``word_uses``: ``word, context, key, count, customers, tables``.

    There is one row for each pair of a context and a word, with the pair's
    ``key``, the uses of the word after the context, and the word's customers
    and tables in the context's restaurant.
    The tables are averages over the kept sweeps, as are the customers. While
    words are seated apart, each restaurant's size is taken as the least it can
    be. A word with very many contexts is seated in parts.
    """
    total = counts.agg(F.approx_count_distinct(F.struct("context", "word"))).first()[0]
    of_context = Window.partitionBy("context")
    of_word = Window.partitionBy("word").orderBy("context", "earlier", "uses").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opens = F.col("earlier") == 0
    guests, dishes = F.sum(F.when(opens, F.col("uses")).otherwise(0)), F.approx_count_distinct(F.when(opens, F.col("word")))
    sized = counts.select("*", guests.over(of_context).alias("guests"), dishes.over(of_context).alias("dishes"))

    def run(batches):
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= BATCH_COUNTS:
                rows = pa.concat_batches(waiting)
                word, context = rows.column(0).to_numpy(), rows.column(1).to_numpy()
                last = word == word[-1]
                # The last word may go on; one that fills the batch is cut between two contexts.
                cut = int(np.argmax(last)) or int(np.argmax(context == context[-1]))
                if cut:
                    yield _seat_words(rows.slice(0, cut), total)
                waiting, size = [rows.slice(cut)], len(rows) - cut
        if size:
            yield _seat_words(pa.concat_batches(waiting), total)

    return sized.select("*", F.sum("uses").over(of_word).alias("whole")).mapInArrow(run, "word long, context long, key long, count long, customers double, tables double")


@dataclass
class Model:
    """A trained model.

    ``words`` has each word's ``count``, its ``chance`` in the corpus and, for
    the restaurant of which it is the context, the ``size`` and the ``share`` of
    the chance that is left to the corpus. ``pairs`` has the ``excess`` of each
    pair of a context and a word: divided by the context's size, it is what the
    restaurant adds to the word's chance. ``unknown`` is the chance of all
    unknown words.
    """

    words: DataFrame
    pairs: DataFrame
    unknown: float
    vocabulary: int
    tokens: int


def fit(training: DataFrame, text: str = "text") -> Model:
    """Train on all texts of ``training``."""
    seated = store(seat(word_uses(training, text)))
    words = seated.groupBy("word").agg(F.sum("count").alias("count"), F.sum("tables").alias("seats"))
    left = F.sum("tables") * CONTEXT[0] + CONTEXT[1]
    contexts = seated.groupBy(F.col("context").alias("word")).agg((F.sum("customers") + CONTEXT[1]).alias("size"), left.alias("left"))
    # A word that nothing new follows has an empty restaurant, which leaves all to the corpus.
    words = store(words.join(contexts, "word", "left").select("word", "count", "seats", F.coalesce("size", F.lit(CONTEXT[1])).alias("size"), F.coalesce(F.col("left") / F.col("size"), F.lit(1.0)).alias("share")))
    vocabulary, n, seats = words.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.sum("seats"), F.lit(0.0))).first()
    discount, strength = CORPUS
    words = words.select("word", "count", ((F.col("seats") - discount) / (seats + strength)).alias("chance"), "size", "share")
    pairs = seated.select("key", (F.col("customers") - CONTEXT[0] * F.col("tables")).alias("excess"))
    return Model(words, pairs, (strength + discount * vocabulary) / (seats + strength), vocabulary, n)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


def _largest(table: DataFrame, by: str) -> tuple[np.ndarray, ...]:
    """The ``SHARED_WORDS`` rows with the largest ``by``, as columns sorted by the first."""
    rows = table.orderBy(F.desc(by), table.columns[0]).limit(SHARED_WORDS).toArrow().sort_by(table.columns[0]).combine_chunks()
    return tuple(column.to_numpy() for column in rows.columns)


def _lists(rows: np.ndarray, n_rows: int, **columns: np.ndarray) -> pa.Array:
    """Structs of ``columns`` as one list for each of ``n_rows`` rows, of which ``rows`` has the numbers in order."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], names=list(columns)))


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document of ``docs``, scored by a model of all texts in ``training``.

    Returns the key, ``n_tokens``, ``n_known`` (tokens that ``training`` has),
    ``train_tokens``, ``base_score`` (log10 probability under additively
    smoothed word frequencies) and ``score`` (log10 probability under the
    hierarchical model). Both models treat all unknown words as one. Null and
    empty texts are the end token alone.

    The most frequent words and pairs are sent to all tasks, in tables of
    bounded size; the rest stays distributed and is joined, with equal results.
    """
    model = fit(training, text)
    smallest = float(model.tokens + ALPHA * (model.vocabulary + 1))
    shared = docs.sparkSession.sparkContext.broadcast((_largest(model.words, "count"), _largest(model.pairs, "excess")))
    own_discount, own_strength = DOCUMENT

    def run(batches):
        (words, counts, chances, sizes, shares), (pairs, excesses) = shared.value
        for block in blocks(batches):
            tokens, first = _tokens(block.column(1))
            n_texts, lengths = len(block), np.diff(first)
            rows = np.repeat(np.arange(n_texts), lengths)
            earlier = _earlier(tokens, first)
            new = earlier == 0
            place = np.arange(len(tokens)) - first[rows]
            different = np.cumsum(new) - new
            different -= different[first[:-1]][rows]
            again, fresh = np.maximum(earlier - own_discount, 0), own_strength + own_discount * different
            previous = _previous(tokens)
            keys = _pairs(previous, tokens).view(np.int64)
            tokens, previous = tokens.view(np.int64), previous.view(np.int64)
            (known, at), (heard, before) = _find(words, tokens), _find(words, previous)
            base = np.zeros(len(tokens))
            base[known] = np.log10((counts[at[known]] + ALPHA) / smallest)
            logs = -np.log10(own_strength + place)
            # Where word and context are in the table, only what the pair adds may be left to the join.
            here, rare = np.flatnonzero(known & heard), np.flatnonzero(~(known & heard))
            listed, pair_at = _find(pairs, keys[here])
            chance = again[here] + fresh[here] * shares[before[here]] * chances[at[here]]
            gain = fresh[here] / sizes[before[here]]
            chance[listed] += gain[listed] * excesses[pair_at[listed]]
            logs[here] += np.log10(chance)
            sought, gain = here[~listed], (gain / chance)[~listed]
            yield pa.RecordBatch.from_arrays([
                block.column(0), pa.array(lengths, pa.int64()), pa.array(np.bincount(rows, known, n_texts).astype(np.int64)), pa.array(np.bincount(rows, base, n_texts)), pa.array(np.bincount(rows, logs, n_texts)),
                _lists(rows[sought], n_texts, key=keys[sought], gain=gain.astype(np.float32)),
                _lists(rows[rare], n_texts, key=keys[rare], word=tokens[rare], context=previous[rare], counted=known[rare], again=again[rare], fresh=fresh[rare]),
            ], names=["key", "n_tokens", "n_known", "base", "logs", "pairs", "rare"])

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    lists = "pairs array<struct<key: long, gain: float>>, rare array<struct<key: long, word: long, context: long, counted: boolean, again: double, fresh: double>>"
    scored = source.mapInArrow(run, f"key {source.schema[0].dataType.simpleString()}, n_tokens long, n_known long, base double, logs double, {lists}")
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()))
    # A pair that training lacks adds nothing.
    raised = scored.select("row", F.explode("pairs").alias("of")).select("row", "of.*").join(model.pairs, "key").select(
        "row", F.lit(0).alias("known"), F.lit(0.0).alias("base"), F.log10(1 + F.col("gain") * F.col("excess")).alias("logs")
    )
    contexts = model.words.select(F.col("word").alias("context"), "size", "share")
    rare = scored.select("row", F.explode("rare").alias("of")).select("row", "of.*").join(model.pairs, "key", "left").join(model.words.select("word", "count", "chance"), "word", "left").join(contexts, "context", "left")
    chance = F.coalesce(F.col("excess") / F.col("size"), F.lit(0.0)) + F.coalesce("share", F.lit(1.0)) * F.coalesce("chance", F.lit(model.unknown))
    rare = rare.select(
        "row",
        (~F.col("counted") & F.col("count").isNotNull()).cast("int").alias("known"),
        F.when(F.col("counted"), 0.0).otherwise(F.log10((F.coalesce("count", F.lit(0)) + ALPHA) / smallest)).alias("base"),
        F.log10(F.col("again") + F.col("fresh") * chance).alias("logs"),
    )
    found = raised.unionByName(rare).groupBy("row").agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("logs").alias("more_logs"))

    def plus(column: str, more: str):
        return F.col(column) + F.coalesce(more, F.lit(0))

    return scored.drop("pairs", "rare").join(found, "row", "left").select(
        F.col("key").alias(key), "n_tokens", plus("n_known", "more_known").alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"), plus("base", "more_base").alias("base_score"), plus("logs", "more_logs").alias("score")
    )


def corpus_scores(spark, folder: str) -> DataFrame:
    """Log-probability of every document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    A tenth of the documents is held out of the model.
    """
    docs = read(spark, folder, "documents")
    held_out = in_fold("doc_id", 10, 0)
    return score_texts(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
