"""Request-log analytics and batch answering of logged lookups.

A retried call is logged again with the same ``request_id``; such rows are
exact copies, so every job here counts distinct request IDs (or drops
duplicates by ID) before anything else.

The batch jobs answer every logged request against one snapshot in a single
Spark job: requests become rows, the lookups become joins on EAN (or on a
search n-gram), and per-request ordering becomes a window over one request's
results, which is bounded by the number of chains or matching products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.functions.text import like_contains_pattern_col, strip_text_col
from gondola.operators.chains import CHAIN, EAN, PRICE, counting_lines
from gondola.operators.lookup import DEFAULT_SEARCH_LIMIT, TOTAL_DECIMAL, round_total
from gondola.operators.skew import salted_join
from gondola.plans.storage import staged

MICROS_PER_HOUR = 3_600_000_000

# Longest literal run of a search pattern used as its index key.
GRAM = 3


def unique_requests(log: DataFrame) -> DataFrame:
    """One row per request_id (logged retries are exact copies)."""
    return log.dropDuplicates(["request_id"])


def search_term(texto: Column) -> Column:
    """A logged phrase as counted: stripped and lower-cased, NULL when empty."""
    t = F.lower(strip_text_col(texto))
    return F.when(t != "", t)


def search_term_frequency(searches: DataFrame) -> DataFrame:
    terms = searches.select("request_id", "requested_at", search_term(F.col("texto")).alias("term"))
    return (
        terms.where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
    )


def approx_top_search_terms(searches: DataFrame, share: float = 0.01) -> DataFrame:
    """Terms asked in more than ``share`` of all requests with a term.

    Counts come from one partially aggregated shuffle of distinct
    (term, request) keys, so the estimates are exact; the threshold compares
    against the total as a scalar subquery.
    """
    freq = search_term_frequency(searches).select("term", "requests")
    total = freq.agg(F.sum("requests")).scalar()
    return freq.where(F.col("requests") > total * F.lit(share)).select(
        "term", F.col("requests").cast("double").alias("requests_estimate")
    )


def _hour_start(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def request_events(searches: DataFrame, baskets: DataFrame, details: DataFrame) -> DataFrame:
    """(kind, request_id, requested_at) of all three logs."""
    def pick(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "request_id", "requested_at")

    return pick(searches, "search").unionByName(pick(baskets, "basket")).unionByName(pick(details, "detail"))


def request_volume_by_hour(searches: DataFrame, baskets: DataFrame, details: DataFrame) -> DataFrame:
    events = request_events(searches, baskets, details)
    return (
        events.withColumn("hour_start", _hour_start(F.col("requested_at")))
        .groupBy("kind", "hour_start")
        .agg(F.count_distinct("request_id").alias("requests"))
    )


def basket_items(baskets: DataFrame) -> DataFrame:
    """(request_id, ean) for each distinct non-NULL element of each request's basket."""
    return (
        unique_requests(baskets)
        .select("request_id", F.explode(F.array_distinct("eans")).alias("ean"))
        .where(F.col("ean").isNotNull())
    )


def basket_item_popularity(baskets: DataFrame, chain_prices: DataFrame) -> DataFrame:
    items = basket_items(baskets).groupBy("ean").agg(F.count_distinct("request_id").alias("requests"))
    chains = chain_prices.groupBy(EAN).agg(F.count(F.lit(1)).alias("chains"))
    return items.join(chains, items.ean == chains[EAN], "left").select(
        items.ean.alias(EAN), "requests", F.coalesce(F.col("chains"), F.lit(0)).cast("long").alias("chains")
    )


# Baskets are paired in parts of so many items, so that a very long one is spread over tasks.
BASKET_PART = 64


def products_asked_together(baskets: DataFrame) -> DataFrame:
    """How often two products are in the same basket; one row for each of the two directions of a pair.

    ``confidence`` is the share of the baskets with ``productos_ean`` that also hold ``other_ean``; ``lift`` compares it
    with the share of all baskets that do.  Pairs are counted before they are shuffled, so a
    popular item sends each task's counts only.
    """
    asked = unique_requests(baskets).select("request_id", F.array_sort(F.array_distinct(F.array_compact("eans"))).alias("eans"))
    part = lambda start: F.slice("eans", start, F.lit(BASKET_PART))
    starts = lambda first: F.explode(F.sequence(first, F.size("eans"), F.lit(BASKET_PART)))
    parts = (
        asked.where(F.size("eans") > 1)
        .withColumn("i", starts(F.lit(1)))
        .withColumn("j", starts(F.col("i")))
        .select("request_id", "i", "j", part(F.col("i")).alias("these"), part(F.col("j")).alias("those"))
        .repartition("request_id", "i", "j")
    )
    pairs = parts.select(F.explode("these").alias("a"), "those").select("a", F.explode("those").alias("b")).where("a < b")
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("requests"))
    held = basket_items(baskets).groupBy("ean").agg(F.count(F.lit(1)).alias("held"))
    side = lambda name: held.select(F.col("ean").alias(name), F.col("held").alias(f"with_{name}"))
    total = asked.agg(F.count(F.lit(1))).scalar()
    counted = together.join(side("a"), "a").join(side("b"), "b").withColumn("lift", F.col("requests") * total / (F.col("with_a") * F.col("with_b")))
    direction = lambda a, b: counted.select(
        F.col(a).alias(EAN), F.col(b).alias("other_ean"), "requests", (F.col("requests") / F.col(f"with_{a}")).alias("confidence"), "lift"
    )
    return direction("a", "b").union(direction("b", "a"))


def unknown_requested_eans(baskets: DataFrame, details: DataFrame, prices: DataFrame) -> DataFrame:
    asked_b = basket_items(baskets).groupBy("ean").agg(F.count_distinct("request_id").alias("n"))
    asked_d = (
        details.where(F.col("ean").isNotNull())
        .groupBy("ean")
        .agg(F.count_distinct("request_id").alias("n"))
    )
    asked = asked_b.unionByName(asked_d).groupBy("ean").agg(F.sum("n").cast("long").alias("requests"))
    known = prices.where(F.col(EAN).isNotNull()).select(F.col(EAN).alias("ean")).distinct()
    return asked.join(known, "ean", "left_anti")


# ---------------------------------------------------------------- baskets


def valid_basket(eans: Column) -> Column:
    """A basket can have complete chains only when it is non-empty, NULL-free and repeat-free."""
    return (
        (F.size(eans) > 0)
        & ~F.exists(eans, lambda e: e.isNull())
        & (F.size(F.array_distinct(eans)) == F.size(eans))
    )


def _requested_chain_minima(chain_prices: DataFrame, eans: DataFrame) -> DataFrame:
    wanted = eans.select(F.col("ean").alias(EAN)).distinct()
    return chain_prices.join(wanted, EAN, "left_semi")


def batch_basket_comparison(baskets: DataFrame, chain_prices: DataFrame) -> DataFrame:
    """Every logged basket answered against one snapshot's (chain, EAN) minima."""
    req = unique_requests(baskets).where(valid_basket(F.col("eans")))
    items = req.select("request_id", F.size("eans").alias("n_items"), F.explode("eans").alias("ean"))
    minima = _requested_chain_minima(chain_prices, items).select(
        CHAIN, F.col(EAN).alias("ean"), F.col("precio_minimo").cast(TOTAL_DECIMAL).alias("m")
    )
    # Popular EANs sit in many baskets: salt the item side of the join.
    per_chain = (
        salted_join(items, minima, ["ean"], ["request_id"])
        .groupBy("request_id", CHAIN)
        .agg(F.sum("m").alias("t"), F.count(F.lit(1)).alias("found"), F.first("n_items").alias("n_items"))
        .where(F.col("found") == F.col("n_items"))
        .select(
            "request_id",
            CHAIN,
            round_total(F.col("t")).alias("total_carrito"),
            F.col("found").cast("long").alias("productos_encontrados"),
        )
    )
    # Per request the window holds at most one row per chain.
    w = Window.partitionBy("request_id").orderBy(F.col("total_carrito").asc_nulls_last(), F.col(CHAIN).asc_nulls_last())
    return per_chain.select(
        "request_id",
        F.row_number().over(w).cast("int").alias("result_rank"),
        CHAIN,
        "total_carrito",
        "productos_encontrados",
    )


def basket_savings(batch: DataFrame) -> DataFrame:
    cents = "decimal(38,2)"
    return (
        batch.groupBy("request_id")
        .agg(
            F.min("total_carrito").alias("cheapest"),
            F.max("total_carrito").alias("dearest"),
            F.count(F.lit(1)).alias("chains"),
        )
        .where(F.col("chains") >= 2)
        .select(
            "request_id",
            "cheapest",
            "dearest",
            F.round(F.col("dearest").cast(cents) - F.col("cheapest").cast(cents), 2).cast("double").alias("saving"),
            "chains",
        )
    )


def product_detail_minima(prices: DataFrame, merchants: DataFrame, eans: DataFrame | None = None) -> DataFrame:
    """(EAN, chain, description) → cheapest counting price, optionally for requested EANs only."""
    if eans is not None:
        prices = prices.join(eans.select(F.col("ean").alias(EAN)).distinct(), EAN, "left_semi")
    return (
        counting_lines(prices, merchants)
        .groupBy(EAN, CHAIN, "productos_descripcion")
        .agg(F.min(PRICE).alias("precio_minimo"))
    )


def batch_product_detail(details: DataFrame, prices: DataFrame, merchants: DataFrame) -> DataFrame:
    req = unique_requests(details).where(F.col("ean").isNotNull()).select("request_id", "ean")
    minima = product_detail_minima(prices, merchants, req).withColumnRenamed(EAN, "ean")
    w = Window.partitionBy("request_id").orderBy(
        F.col("precio_minimo").asc_nulls_last(),
        F.col(CHAIN).asc_nulls_last(),
        F.col("productos_descripcion").asc_nulls_last(),
    )
    return salted_join(req, minima, ["ean"], ["request_id"]).select(
        "request_id",
        F.row_number().over(w).cast("int").alias("result_rank"),
        CHAIN,
        "productos_descripcion",
        "precio_minimo",
    )


# ---------------------------------------------------------------- searches


def _pattern_key(text: Column) -> Column:
    """Index key of a search text: the first GRAM characters of its longest literal run.

    Every description matching the pattern contains that run (lower-cased),
    hence that key; '' marks a pattern made only of wildcards.
    """
    runs = F.split(F.lower(text), "[%_]", -1)
    longest = F.aggregate(
        runs, F.lit(""), lambda acc, r: F.when(F.char_length(r) > F.char_length(acc), r).otherwise(acc)
    )
    return F.substring(longest, 1, GRAM)


def _grams(text: Column, lengths: list[int]) -> Column:
    """Distinct substrings of a text with the given lengths (1 to GRAM characters)."""
    n = F.char_length(text)

    def ngrams(k: int) -> Column:
        return F.when(
            n >= k,
            F.transform(F.sequence(F.lit(1), n - k + 1), lambda i: F.substring(text, i, k)),
        ).otherwise(F.array().cast("array<string>"))

    parts = [ngrams(k) for k in lengths]
    return F.array_distinct(parts[0] if len(parts) == 1 else F.concat(*parts))


def search_patterns(searches: DataFrame) -> DataFrame:
    """One row per request with its stripped text and effective limit."""
    req = unique_requests(searches)
    text = strip_text_col(F.col("texto"))
    limit = F.coalesce(F.col("limite"), F.lit(DEFAULT_SEARCH_LIMIT))
    return req.select("request_id", "texto", text.alias("term"), limit.alias("limite")).where(
        F.col("term").isNotNull() & (F.col("term") != "")
    )


def search_matches(patterns: DataFrame, prices: DataFrame) -> DataFrame:
    """(term, EAN, description) for every distinct term and every product it matches.

    Candidates come from an equi-join on the term's key n-gram (or, for
    wildcard-only terms, on the minimum length they need), then the exact
    case-insensitive LIKE test filters them.  No term is compared with
    products that cannot match it.
    """
    terms = patterns.select("term").distinct().select(
        "term",
        _pattern_key(F.col("term")).alias("key"),
        F.char_length(F.regexp_replace("term", "[^_]", "")).alias("min_len"),
    )
    products = (
        prices.where(F.col(EAN).isNotNull() & F.col("productos_descripcion").isNotNull())
        .select(EAN, "productos_descripcion")
        .distinct()
        .withColumn("lower_desc", F.lower("productos_descripcion"))
    )
    keyed_terms = terms.where(F.col("key") != "")
    wanted_keys = keyed_terms.select("key").distinct()
    # Only the key lengths in use (at most GRAM values) are cut from descriptions.
    lengths = sorted(r[0] for r in wanted_keys.select(F.char_length("key")).distinct().collect())
    if lengths:
        product_grams = products.select(
            EAN, "productos_descripcion", F.explode(_grams(F.col("lower_desc"), lengths)).alias("key")
        ).join(wanted_keys, "key", "left_semi")
        by_key = keyed_terms.join(product_grams, "key").select("term", EAN, "productos_descripcion")
    else:
        by_key = keyed_terms.select("term", F.lit(None).cast("string").alias(EAN),
                                    F.lit(None).cast("string").alias("productos_descripcion")).where(F.lit(False))

    wild_terms = terms.where(F.col("key") == "")
    max_len = wild_terms.agg(F.coalesce(F.max("min_len"), F.lit(0))).scalar()
    product_lens = products.select(
        EAN,
        "productos_descripcion",
        F.explode(F.sequence(F.lit(0), F.least(F.char_length("lower_desc"), max_len))).alias("min_len"),
    )
    by_len = wild_terms.join(product_lens, "min_len").select("term", EAN, "productos_descripcion")

    candidates = by_key.unionByName(by_len)
    return candidates.where(
        F.ilike(F.col("productos_descripcion"), like_contains_pattern_col(F.col("term")))
    )


def ranked_matches(matches: DataFrame) -> DataFrame:
    """``matches`` with their place among all of their term, ordered by description and EAN.

    The matches of a popular term lie in several partitions, each with a range of them.  A place is that within the
    partition plus the number of matches in the partitions before it, so no task ranks a whole term.
    """
    order = ["term", "productos_descripcion", EAN]
    dealt = staged(matches, "search-matches").repartitionByRange(*order).sortWithinPartitions(*order)
    placed = staged(dealt.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "placed-matches")
    parts = placed.groupBy("term", "part").agg(F.count(F.lit(1)).alias("held"), F.min("place").alias("first"))
    earlier = Window.partitionBy("term").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    rank = (F.col("before") + F.col("place") - F.col("first") + 1).cast("int")
    return placed.join(parts, ["term", "part"]).select("term", EAN, "productos_descripcion", rank.alias("result_rank"))


def batch_product_search(searches: DataFrame, prices: DataFrame) -> DataFrame:
    """Every logged search answered: ranked (EAN, description) rows per request, up to its limit."""
    patterns = search_patterns(searches).where(F.col("limite") > 0)
    matches = search_matches(patterns, prices)
    # Rank once per distinct term, up to the largest limit asked with it; requests sharing a term share the ranking.
    most = patterns.groupBy("term").agg(F.max("limite").alias("most"))
    wanted = ranked_matches(matches).join(most, "term").where(F.col("result_rank") <= F.col("most")).drop("most")
    return (
        patterns.join(wanted, "term")
        .where(F.col("result_rank") <= F.col("limite"))
        .select("request_id", "result_rank", EAN, "productos_descripcion")
    )


def zero_result_searches(searches: DataFrame, prices: DataFrame) -> DataFrame:
    patterns = search_patterns(searches)
    matched = search_matches(patterns, prices).select("term").distinct()
    return patterns.join(matched, "term", "left_anti").select("request_id", "texto")
