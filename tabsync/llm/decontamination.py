"""Finding documents that quote a benchmark item, with DataFrame functions only.

A *window* is a run of a document's words that is as long as some item. Windows get SimHash fingerprints, a
multi-index on blocks of bits pairs them with every item of their length within a Hamming radius, and the exact
weighted Jaccard similarity of their shingles decides. A shingle weighs less the more items have it, so a stock
phrase of the benchmark cannot make a match alone. A document that is a little shorter than an item is itself the
window for that item.

There is a window at every word for every item length, so those that cannot pass the exact test are not
fingerprinted. A shingle that no item has weighs the most. A window can therefore reach p percent only if p
percent of its shingles are *familiar*: in a Bloom filter of the benchmark, which has no false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    lower,
    md5,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from tabsync.functions.columns import constant
from tabsync.llm import simhash
from tabsync.llm.corpus import (
    DOCUMENT_KEY,
    join_by_document,
    select_text_columns,
    exclude_documents,
)
from tabsync.runtime import materialize, broadcast_if_small

_WORD = r"[\p{L}\p{M}\p{N}]+"
_BLOOM_FILTER_WORDS = 2**21
_WEIGHT_SCALE = 1000
_LEAKS_SCHEMA = "doc_id BIGINT, text_hash BIGINT, item_id BIGINT, first_word INT, n_words INT, similarity DOUBLE"


@dataclass(frozen=True)
class MatchConfig:
    """A window quotes an item if it is within ``radius`` of 60 bits, and ``percent`` similar in its shingles.

    A verbatim quote is always found. An edited one moves a few bits; a wider radius misses fewer and costs more.
    A document that is shorter than an item is compared with it if it has ``percent`` of its number of shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    radius: int = 11


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, match: MatchConfig = MatchConfig()
) -> DataFrame:
    """For each document and item that it quotes: both ids, and the best window with its ``similarity``.

    The window is given as ``first_word`` and ``n_words``; the earliest wins a tie. Words are runs of letters and
    digits in lower case, so punctuation and layout do not matter, and whole texts of any length are searched.
    An item with fewer words than a shingle, or null, matches nothing. Items with the same words count once, under
    their least ``item_id``, and so do repeated documents. Other columns are ignored, and either table may be empty.
    """
    items = _items(benchmark, match)
    # Different lengths are few: there cannot be more than the square root of twice the benchmark's words.
    lengths = sorted(items.agg(collect_set("n_words")).first()[0])
    if not lengths:
        return docs.sparkSession.range(0).select(
            inline(constant([], f"ARRAY<STRUCT<{_LEAKS_SCHEMA}>>"))
        )
    if lengths[-1] > simhash.MAX_WORDS:
        raise ValueError(
            f"split benchmark items of more than {simhash.MAX_WORDS} words"
        )
    item_shingles = (
        _explode_shingles(items, match, "item")
        .groupBy("item", "shingle")
        .agg(count("*").alias("in_item"))
    )
    item_shingles = materialize(item_shingles, "item-shingles")
    bloom = item_shingles.groupBy(_bloom_word_index().alias("cell")).agg(
        bit_or(_bloom_bit_mask()).alias("bits")
    )

    places = materialize(
        _find_candidate_spans(select_text_columns(docs), bloom, lengths, match),
        "stretches",
    )
    stretches = places.select("stretch", "words").dropDuplicates(["stretch"])
    candidates = _find_candidate_items(
        _fingerprint_windows(stretches, bloom, lengths, match), items, match.radius
    )
    quotes = _verify_candidates(
        candidates.join(stretches, "stretch"), item_shingles, match
    )

    quotes = broadcast_if_small(quotes.join(items.select("item", "item_id"), "item"))
    found = (
        places.withColumn("held", size("words")).drop("words").join(quotes, "stretch")
    )
    # A stretch is a short window only where it is a whole document, not where the same words end a longer one.
    found = found.where("origin = 0 OR n_words <= held").withColumn(
        "n_words", least("n_words", "held")
    )
    window = struct(
        (-col("similarity")).alias("distance"),
        expr("origin + start AS first_word"),
        "n_words",
    )
    best = found.groupBy(*DOCUMENT_KEY, "item", "item_id").agg(
        F.min(window).alias("best")
    )
    return best.selectExpr(
        *DOCUMENT_KEY,
        "item_id",
        "best.first_word",
        "best.n_words",
        "-best.distance AS similarity",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, match: MatchConfig = MatchConfig()
) -> DataFrame:
    """For each row: ``doc_id``, whether it is ``contaminated``, how many items it quotes, and its closest quote."""
    quote = struct("item_id", "first_word", "n_words", "similarity")
    closest = min_by(quote, struct(-col("similarity"), "first_word", "item_id"))
    leaks = find_leaks(docs, benchmark, match).groupBy(*DOCUMENT_KEY)
    judged = join_by_document(
        select_text_columns(docs),
        leaks.agg(count("*").alias("items"), closest.alias("closest")),
        "left",
    )
    return judged.selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "zeroifnull(items) AS n_items",
        "closest.*",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, match: MatchConfig = MatchConfig()
) -> DataFrame:
    """All columns of the rows in which :func:`find_leaks` finds nothing."""
    return exclude_documents(docs, find_leaks(docs, benchmark, match))


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD), 0).alias("words")


def _items(benchmark: DataFrame, match: MatchConfig) -> DataFrame:
    worded = benchmark.select(col("item_id").cast("long"), _words()).where(
        size("words") >= match.shingle_words
    )
    distinct = worded.groupBy("words").agg(F.min("item_id").alias("item_id"))
    return materialize(
        distinct.withColumns({"item": xxhash64("words"), "n_words": size("words")}),
        "items",
    )


def _word_ngrams(match: MatchConfig) -> Column:
    """For each of ``words``, a struct of it and the words after it in its shingle; null beyond the end."""
    return arrays_zip(
        *(
            F.slice("words", 1 + shift, size("words"))
            for shift in range(match.shingle_words)
        )
    )


def _explode_shingles(rows: DataFrame, match: MatchConfig, *carried: str) -> DataFrame:
    """One row for each whole ``shingle`` of ``words``, with its ``pos``."""
    runs = rows.select(*carried, posexplode(_word_ngrams(match)))
    whole = runs.where(col("col")[str(match.shingle_words - 1)].isNotNull())
    return whole.select(*carried, "pos", xxhash64("col").alias("shingle"))


def _bloom_word_index() -> Column:
    return col("shingle").bitwiseAND(_BLOOM_FILTER_WORDS - 1)


def _bloom_bit_mask() -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )


def _with_bloom_hit(shingles: DataFrame, bloom: DataFrame) -> DataFrame:
    """The filter has at most ``_FILTER_CELLS`` rows of two numbers, however large the benchmark is."""
    probed = shingles.join(broadcast(bloom), _bloom_word_index() == col("cell"), "left")
    return probed.withColumn(
        "familiar",
        coalesce(
            col("bits").bitwiseAND(_bloom_bit_mask()) == _bloom_bit_mask(), lit(False)
        ),
    )


def _find_candidate_spans(
    texts: DataFrame, bloom: DataFrame, lengths: list[int], match: MatchConfig
) -> DataFrame:
    """The parts of documents that have enough familiar shingles for the shortest window.

    A stretch begins at an ``origin`` every n words and has 2n ``words``, where n is the longest item's length, so
    it holds all windows that start in its first half. Equal stretches have one key and are searched once.
    """
    step = lengths[-1]
    fewest = lengths[0] - match.shingle_words + 1
    shingles = _explode_shingles(
        texts.select(*DOCUMENT_KEY, _words()), match, *DOCUMENT_KEY
    )
    both_origins = (
        f"explode(array(pos - pos % {step}, pos - pos % {step} - {step})) AS origin"
    )
    hits = (
        _with_bloom_hit(shingles, bloom)
        .where("familiar")
        .selectExpr(*DOCUMENT_KEY, both_origins)
    )
    dense = hits.where("origin >= 0").groupBy(*DOCUMENT_KEY, "origin").count()
    fewest_in_document = math.ceil(match.percent * fewest / 100)
    dense = dense.where(
        f"100 * count >= {match.percent} * if(origin = 0, {fewest_in_document}, {fewest})"
    )
    origins = dense.groupBy(*DOCUMENT_KEY).agg(collect_list("origin").alias("origins"))

    worded = join_by_document(texts, origins).select(*DOCUMENT_KEY, "origins", _words())
    cuts = f"transform(origins, origin -> struct(origin, slice(words, origin + 1, {2 * step})))"
    stretches = worded.selectExpr(*DOCUMENT_KEY, f"inline({cuts}) AS (origin, words)")
    return stretches.withColumn("stretch", unhex(md5(array_join("words", " "))))


def _fingerprint_windows(
    stretches: DataFrame, bloom: DataFrame, lengths: list[int], match: MatchConfig
) -> DataFrame:
    """The ``fingerprint`` of each window that is familiar enough, by ``stretch``, ``start`` and item's ``n_words``."""
    # One more word stands at the end, so that there are totals before every position and after the last.
    runs = stretches.withColumn("words", array_append("words", "")).select(
        "stretch", posexplode(_word_ngrams(match))
    )
    hashed = runs.selectExpr(
        "stretch", "pos", "xxhash64(col) AS shingle", "xxhash64(col.`0`) AS word"
    )
    addends = {
        "familiar": col("familiar").cast("long"),
        **simhash.counter_increments("word"),
    }
    so_far = (
        Window.partitionBy("stretch")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    before = struct(
        "pos",
        *(
            (F.sum(value).over(so_far) - value).alias(name)
            for name, value in addends.items()
        ),
    )
    running = _with_bloom_hit(hashed, bloom).select("stretch", before.alias("before"))
    totals = running.groupBy("stretch").agg(
        sort_array(collect_list("before")).alias("totals")
    )

    starts = totals.selectExpr(
        "*", f"explode(sequence(0, least({lengths[-1]}, size(totals)) - 1)) AS start"
    )
    windows = starts.withColumn("n_words", explode(constant(lengths, "ARRAY<INT>")))
    windows = windows.withColumn(
        "taken", expr("if(start = 0, least(n_words, size(totals) - 1), n_words)")
    )
    n_shingles, in_item = (
        f"({words} - {match.shingle_words - 1})" for words in ("taken", "n_words")
    )
    fitting = windows.where(
        f"start + taken < size(totals) AND 100 * {n_shingles} >= {match.percent} * {in_item}"
    )
    familiar = (
        f"get(totals, start + {n_shingles}).familiar - get(totals, start).familiar"
    )
    hopeful = fitting.where(f"100 * ({familiar}) >= {match.percent} * {n_shingles}")
    ends = hopeful.selectExpr(
        "*", "get(totals, start) AS opening", "get(totals, start + taken) AS closing"
    )
    fingerprint = simhash.fingerprint(
        lambda tally: f"closing.{tally} - opening.{tally}", "taken"
    )
    # As a generator's output it is computed once, however many join keys and filters use it.
    return ends.select(
        "stretch", "start", "n_words", explode(array(fingerprint)).alias("fingerprint")
    )


def _find_candidate_items(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Each window with every ``item`` of its length whose fingerprint is within ``radius`` bits of its own."""
    words = items.select("item", "n_words", explode("words").alias("word")).withColumn(
        "word", xxhash64("word")
    )
    sums = (
        F.sum(value).alias(name)
        for name, value in simhash.counter_increments("word").items()
    )
    prints = (
        words.groupBy("item", "n_words")
        .agg(*sums)
        .withColumn("item_print", simhash.fingerprint(str, "n_words"))
    )
    index = prints.drop(*simhash.COUNTER_COLUMNS).withColumn(
        "key", explode(simhash.index_keys("item_print", radius))
    )
    met = windows.withColumn("key", explode(simhash.probe_keys("fingerprint"))).join(
        broadcast_if_small(index), ["n_words", "key"]
    )
    near = met.where(f"bit_count(fingerprint ^ item_print) <= {radius}")
    return near.select("stretch", "start", "n_words", "item").distinct()


def _verify_candidates(
    candidates: DataFrame, item_shingles: DataFrame, match: MatchConfig
) -> DataFrame:
    """The candidates whose shingles, counted with repeats, are similar enough. Weights are whole numbers."""
    rarity = ceil(_WEIGHT_SCALE / (1 + log(count("*"))))
    weights = (
        item_shingles.groupBy("shingle")
        .agg(rarity.alias("weight"))
        .where(col("weight") < _WEIGHT_SCALE)
    )
    weights = broadcast_if_small(weights)
    weight = coalesce("weight", lit(_WEIGHT_SCALE))
    weighted_items = item_shingles.join(weights, "shingle", "left")
    item_weights = weighted_items.groupBy("item").agg(
        F.sum(weight * col("in_item")).alias("item_weight")
    )

    candidate = ("stretch", "start", "n_words", "item")
    quoted = candidates.withColumn(
        "words", F.slice("words", col("start") + 1, col("n_words"))
    )
    counts = (
        _explode_shingles(quoted, match, *candidate)
        .groupBy(*candidate, "shingle")
        .agg(count("*").alias("in_window"))
    )
    compared = counts.join(weights, "shingle", "left").join(
        broadcast_if_small(item_shingles), ["item", "shingle"], "left"
    )
    sums = compared.groupBy(*candidate).agg(
        F.sum(weight * col("in_window")).alias("window_weight"),
        F.sum(weight * least("in_window", zeroifnull("in_item"))).alias("common"),
    )
    union = col("window_weight") + col("item_weight") - col("common")
    similar = sums.join(broadcast_if_small(item_weights), "item").where(
        100 * col("common") >= match.percent * union
    )
    return similar.select(*candidate, (col("common") / union).alias("similarity"))
