"""Ready-to-run jobs over a landing area.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
feed line tables and request logs as Parquet (``feed_prices.parquet``,
``feed_members.parquet``, ...), reads them, and returns a lazy DataFrame.
Parameters default to what a daily run uses: the newest archive is the
current snapshot, the one before it is the previous snapshot, and the
example basket and product are the ones users ask for most in the
request logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.operators import chains, feed_audit, history, lookup, requests
from gondola.operators.chains import CHAIN, EAN
from gondola.sources.extract import extract_branches, extract_merchants, extract_prices, snapshot_from_feed
from gondola.sources.feed import Feed, RequestLogs, read_table
from gondola.sources.routing import inner_zip_worklist as worklist_of
from gondola.sources.routing import member_routing as routing_of

DEFAULT_SEARCH_TEXT = "leche"
DEFAULT_BASKET_SIZE = 3


def archives_by_day(feed: Feed) -> list[str]:
    """Archive names ordered by feed day, newest last (one small aggregate)."""
    rows = feed.members.groupBy("archive").agg(F.max("feed_date").alias("d")).orderBy("d", "archive").collect()
    return [r["archive"] for r in rows]


def archives_by_landing(feed: Feed) -> list[str]:
    """Archive names in the order in which their first retailer ZIP landed."""
    rows = feed.members.groupBy("archive").agg(F.min("published_at").alias("t")).orderBy("t", "archive").collect()
    return [r["archive"] for r in rows]


def current_archive(feed: Feed) -> str:
    return archives_by_day(feed)[-1]


def previous_and_current(feed: Feed) -> tuple[str, str]:
    names = archives_by_day(feed)
    return (names[-2] if len(names) > 1 else names[-1]), names[-1]


def popular_basket_eans(baskets: DataFrame, n: int) -> list[str]:
    """The ``n`` EANs put in the most logged baskets (ties by EAN): the basket users build."""
    rows = (
        requests.basket_items(baskets)
        .groupBy("ean")
        .agg(F.count_distinct("request_id").alias("c"))
        .orderBy(F.desc("c"), "ean")
        .limit(n)
        .collect()
    )
    return [r["ean"] for r in rows]


def most_requested_ean(details: DataFrame) -> str | None:
    """The EAN of the most logged product-detail calls (ties by EAN)."""
    row = (
        requests.unique_requests(details)
        .where(F.col("ean").isNotNull())
        .groupBy("ean")
        .agg(F.count(F.lit(1)).alias("c"))
        .orderBy(F.desc("c"), "ean")
        .first()
    )
    return None if row is None else row["ean"]


def _lookup_snapshot(spark: SparkSession, root: str, eans: list[str]):
    """Current snapshot reduced, at the scan, to lines that can carry ``eans``."""
    feed = Feed.read(spark, root)
    return snapshot_from_feed(feed, current_archive(feed), eans=eans)


def _current(spark: SparkSession, root: str):
    feed = Feed.read(spark, root)
    archive = current_archive(feed)
    return feed, archive, snapshot_from_feed(feed, archive)


def _current_chain_prices(spark: SparkSession, root: str) -> DataFrame:
    _, _, snap = _current(spark, root)
    return chains.chain_min_prices(snap.prices, snap.merchants)


# ------------------------------------------------------------ lookups


def product_search(
    spark: SparkSession, root: str, text: str = DEFAULT_SEARCH_TEXT, limit: int = lookup.DEFAULT_SEARCH_LIMIT
) -> DataFrame:
    """Products whose description contains ``text``, the first ``limit`` by description (current snapshot)."""
    _, _, snap = _current(spark, root)
    return lookup.product_search(snap.prices, text, limit)


def product_price_detail(spark: SparkSession, root: str, ean: str | None = None) -> DataFrame:
    """One product's cheapest valid price per chain and description spelling; by default the most requested one's."""
    ean = ean or most_requested_ean(RequestLogs.read(spark, root).details)
    snap = _lookup_snapshot(spark, root, [ean])
    return lookup.product_price_detail(snap.prices, snap.merchants, ean)


def basket_comparison(spark: SparkSession, root: str, eans: list[str] | None = None) -> DataFrame:
    """Chains ranked by the cost of a basket, keeping chains that stock every item; by default the most requested basket."""
    basket = eans or popular_basket_eans(RequestLogs.read(spark, root).baskets, DEFAULT_BASKET_SIZE)
    snap = _lookup_snapshot(spark, root, basket)
    return lookup.basket_comparison(snap.prices, snap.merchants, basket)


def basket_comparison_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Basket comparison after reducing a basket with repeats and a NULL slot to its distinct items."""
    basket = popular_basket_eans(RequestLogs.read(spark, root).baskets, DEFAULT_BASKET_SIZE)
    snap = _lookup_snapshot(spark, root, basket)
    # A basket as users send it: items repeated and a NULL slot.
    return lookup.basket_comparison(snap.prices, snap.merchants, [*basket, basket[0], None], dedupe=True)


def store_basket_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Single branches ranked by the cost of the most requested basket."""
    basket = popular_basket_eans(RequestLogs.read(spark, root).baskets, DEFAULT_BASKET_SIZE)
    snap = _lookup_snapshot(spark, root, basket)
    return lookup.store_basket_comparison(snap.prices, snap.merchants, basket)


# ------------------------------------------------------------ chain statistics


def chain_min_prices(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest valid price and branch count per chain and EAN in the current snapshot."""
    return _current_chain_prices(spark, root)


def cheapest_chain_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Per EAN, the chain or chains at the lowest price and how many chains sell it."""
    return chains.cheapest_chain_per_product(_current_chain_prices(spark, root))


def product_chain_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per EAN, how many chains and branches offer it at a valid price."""
    _, _, snap = _current(spark, root)
    return chains.product_chain_coverage(snap.prices, snap.merchants)


def price_spread_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest chain price of EANs sold by two or more chains."""
    return chains.price_spread_per_product(_current_chain_prices(spark, root))


def chain_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Each chain's mean price ratio to the cheapest chain over shared EANs."""
    return chains.chain_price_index(_current_chain_prices(spark, root))


def split_basket_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest chain for each item of the most requested basket, buying items separately."""
    basket = popular_basket_eans(RequestLogs.read(spark, root).baskets, DEFAULT_BASKET_SIZE)
    snap = _lookup_snapshot(spark, root, basket)
    return chains.split_basket_cost(chains.chain_min_price(snap.prices, snap.merchants), basket)


def promotion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per chain, valid lines with a first promotion below list price and the mean discount."""
    _, _, snap = _current(spark, root)
    return chains.promotion_summary(snap.prices, snap.merchants)


def chain_pair_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Shared EANs and Jaccard overlap for every pair of chains."""
    return chains.chain_pair_overlap(_current_chain_prices(spark, root))


def chain_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per chain, joined price lines, valid products and complete branch IDs."""
    _, _, snap = _current(spark, root)
    return chains.chain_product_counts(snap.prices, snap.merchants)


def approx_distinct_products_per_chain(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct valid products per chain."""
    _, _, snap = _current(spark, root)
    return chains.approx_distinct_products_per_chain(snap.prices, snap.merchants)


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines priced over five times above or below their EAN's median."""
    _, _, snap = _current(spark, root)
    return chains.price_outliers(snap.prices, snap.merchants)


def approx_price_quantiles_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Sketch median and 90th percentile of each EAN's valid list prices."""
    _, _, snap = _current(spark, root)
    return chains.approx_price_quantiles_per_product(snap.prices)


# ------------------------------------------------------------ feed audits


def inner_zip_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Retailer ZIPs of every archive numbered in archive order; an archive without any is an error."""
    from gondola.sources.routing import checked_worklist

    return checked_worklist(Feed.read(spark, root).members)


def member_routing(spark: SparkSession, root: str) -> DataFrame:
    """The member file read as merchants, branches and prices in each retailer ZIP."""
    return routing_of(Feed.read(spark, root).members).select(
        "archive", "inner_zip", "table_kind", "member_path", "entry_order"
    )


def feed_manifest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every archive entry with its normalised header, routed table and line count."""
    return feed_audit.feed_manifest_audit(Feed.read(spark, root))


def header_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Allow-listed columns missing from, and extra columns in, each routed member's header."""
    return feed_audit.header_conformance(Feed.read(spark, root).members)


def archive_validation(spark: SparkSession, root: str) -> DataFrame:
    """Problems that block (or warn about) loading each archive."""
    return feed_audit.archive_validation(Feed.read(spark, root).members)


def late_inner_zips(spark: SparkSession, root: str) -> DataFrame:
    """Retailer ZIPs that landed after their feed day ended, and how many hours late."""
    return feed_audit.late_inner_zips(Feed.read(spark, root).members)


def archive_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per archive: retailer ZIP count, first and last landing, late landings."""
    return feed_audit.archive_freshness(Feed.read(spark, root).members)


def stale_member_lines(spark: SparkSession, root: str) -> DataFrame:
    """Price lines in members the load never reads, per member."""
    return feed_audit.stale_member_lines(Feed.read(spark, root))


def id_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Every raw identifier value per column with its cleaned form and line count."""
    return feed_audit.id_cleaning(Feed.read(spark, root))


def duplicate_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Price lines of the current archive repeated verbatim within a retailer ZIP."""
    feed = Feed.read(spark, root)
    return feed_audit.duplicate_price_lines(feed, current_archive(feed))


def orphan_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Price lines whose merchant pair no merchant line of the archive carries."""
    feed = Feed.read(spark, root)
    return feed_audit.orphan_price_lines(feed, current_archive(feed))


def price_lines_without_branch(spark: SparkSession, root: str) -> DataFrame:
    """Price lines naming a branch missing from the archive's branch files."""
    feed = Feed.read(spark, root)
    return feed_audit.price_lines_without_branch(feed, current_archive(feed))


def branches_without_prices(spark: SparkSession, root: str) -> DataFrame:
    """Branches of the current archive with no usable price."""
    feed = Feed.read(spark, root)
    return feed_audit.branches_without_prices(feed, current_archive(feed))


def shared_chain_names(spark: SparkSession, root: str) -> DataFrame:
    """Chain names carried by more than one merchant pair."""
    feed = Feed.read(spark, root)
    return feed_audit.shared_chain_names(feed, current_archive(feed))


def description_variants(spark: SparkSession, root: str) -> DataFrame:
    """EANs with more than one description spelling in the current snapshot."""
    _, _, snap = _current(spark, root)
    return feed_audit.description_variants(snap.prices)


def price_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Routed price lines of the current archive whose list price is unusable, with the reason."""
    feed = Feed.read(spark, root)
    archive = current_archive(feed)
    lines = feed_audit.routed_price_lines(feed, archive)
    return _beside_snapshot(spark, feed, archive, "price_quarantine", feed_audit.price_quarantine(lines).drop("archive"))


def snapshot_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per retailer ZIP: lines loaded, prices nulled, IDs changed and lines skipped."""
    feed = Feed.read(spark, root)
    archive = current_archive(feed)
    return _beside_snapshot(spark, feed, archive, "load_audit", feed_audit.snapshot_load_audit(feed, archive))


def _beside_snapshot(spark: SparkSession, feed: Feed, archive: str, name: str, report: DataFrame) -> DataFrame:
    """Publish the archive with ``report`` next to its tables, and read the report back.

    An archive that must not be loaded is not published; its report is returned all the same.
    """
    from gondola.plans import snapshot
    from gondola.plans.storage import fresh_dir

    try:
        snapshot.validate_archive(feed, archive)
    except snapshot.ArchiveRejected:
        return report
    target = fresh_dir(spark, name)
    snapshot.publish_snapshot(spark, target, archive, snapshot_from_feed(feed, archive), {name: report})
    return snapshot.read_side_table(spark, target, name)


def feed_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five raw lines of the first retailer ZIP's price file."""
    feed = Feed.read(spark, root)
    archive = current_archive(feed)
    first = worklist_of(feed.members, archive).where(F.col("work_index") == 0).first()
    return feed_audit.feed_preview(feed, archive, first["inner_zip"], 5)


def product_attributes(spark: SparkSession, root: str) -> DataFrame:
    """EAN, description, brand and product ID of every routed price line."""
    feed = Feed.read(spark, root)
    return feed_audit.product_attributes(feed, current_archive(feed))


def brand_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products and lines per brand as written."""
    feed = Feed.read(spark, root)
    return feed_audit.brand_product_counts(feed_audit.product_attributes(feed, current_archive(feed)))


def approx_distinct_eans_per_archive(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct EANs listed by each archive."""
    return feed_audit.approx_distinct_eans_per_archive(Feed.read(spark, root))


def archive_member_headers(spark: SparkSession, root: str) -> DataFrame:
    """Column names of every member that the load would read, from the first text of each file."""
    from gondola.sources.routing import archive_member_headers as headers

    return headers(read_table(spark, root, "member_heads"))


def price_extract(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, typed price table of the current archive with its retailer ZIP."""
    feed = Feed.read(spark, root)
    return extract_prices(feed, current_archive(feed))


def branch_extract(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned branch table of the current archive."""
    feed = Feed.read(spark, root)
    return extract_branches(feed, current_archive(feed))


def merchant_extract(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned merchant table of the current archive, all columns."""
    feed = Feed.read(spark, root)
    return extract_merchants(feed, current_archive(feed))


# ------------------------------------------------------------ history


def price_changes_between_archives(spark: SparkSession, root: str) -> DataFrame:
    """Branch-product prices that changed between the previous and current archive."""
    feed = Feed.read(spark, root)
    old, new = previous_and_current(feed)
    return history.price_changes_between_archives(
        extract_prices(feed, old, lineage=()), extract_prices(feed, new, lineage=())
    )


def assortment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products each chain started or stopped offering between the two newest archives."""
    feed = Feed.read(spark, root)
    old, new = previous_and_current(feed)
    a, b = snapshot_from_feed(feed, old), snapshot_from_feed(feed, new)
    return history.assortment_changes(
        chains.chain_min_price(a.prices, a.merchants), chains.chain_min_price(b.prices, b.merchants)
    )


def chain_min_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Compute the history of every archive, store it partitioned by feed day, read it back."""
    from gondola.plans.storage import fresh_dir

    target = fresh_dir(spark, "price-history")
    history.write_price_history(history.chain_min_price_history(Feed.read(spark, root)), target)
    return spark.read.parquet(target).select("feed_date", CHAIN, EAN, "precio_minimo")


def cheapest_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Per EAN and feed day, the lowest chain price and how many chains offered it."""
    return history.cheapest_price_history(history.chain_min_price_history(Feed.read(spark, root)))


def chain_price_index_history(spark: SparkSession, root: str) -> DataFrame:
    """The chain price index for every feed day."""
    return history.chain_price_index_history(history.chain_min_price_history(Feed.read(spark, root)))


def daily_basket_trend(spark: SparkSession, root: str) -> DataFrame:
    """The most requested basket's cost per chain for every feed day."""
    feed = Feed.read(spark, root)
    basket = popular_basket_eans(RequestLogs.read(spark, root).baskets, DEFAULT_BASKET_SIZE)
    return history.daily_basket_trend(feed, basket)


def price_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    """For every product-detail call, the first later day on which the product was cheaper than when asked for."""
    return history.price_drop_alerts(RequestLogs.read(spark, root).details, cheapest_price_history(spark, root))


def daily_price_index(spark: SparkSession, root: str) -> DataFrame:
    """How the prices of the same products in the same branches moved from day to day, chained into one index."""
    return history.daily_price_index(Feed.read(spark, root))


def merchant_name_changes(spark: SparkSession, root: str) -> DataFrame:
    """Banner renames between consecutive archives."""
    return history.merchant_name_changes(Feed.read(spark, root))


# ------------------------------------------------------------ request logs


def search_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each search phrase was asked, with first and last time seen."""
    return requests.search_term_frequency(RequestLogs.read(spark, root).searches)


def approx_top_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Search phrases asked in more than 1% of searches."""
    return requests.approx_top_search_terms(RequestLogs.read(spark, root).searches)


def request_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Search, basket and detail calls per UTC hour."""
    logs = RequestLogs.read(spark, root)
    return requests.request_volume_by_hour(logs.searches, logs.baskets, logs.details)


def basket_item_popularity(spark: SparkSession, root: str) -> DataFrame:
    """How often each EAN is put in baskets and how many chains offer it."""
    return requests.basket_item_popularity(
        RequestLogs.read(spark, root).baskets, _current_chain_prices(spark, root)
    )


def products_asked_together(spark: SparkSession, root: str) -> DataFrame:
    """How often two products are in the same basket, and how much more often than by chance."""
    return requests.products_asked_together(RequestLogs.read(spark, root).baskets)


def nearby_basket_comparison(spark: SparkSession, root: str, radius_km: int = 10) -> DataFrame:
    """What every logged basket costs in the single branches near the shopper."""
    from gondola.operators import nearby

    logs = RequestLogs.read(spark, root)
    feed, archive, snap = _current(spark, root)
    positions = nearby.branch_positions(feed, archive)
    return nearby.nearby_basket_comparison(logs.baskets, logs.locations, positions, snap.prices, snap.merchants, radius_km)


def unknown_requested_eans(spark: SparkSession, root: str) -> DataFrame:
    """Requested EANs that no price line of the current snapshot carries."""
    logs = RequestLogs.read(spark, root)
    _, _, snap = _current(spark, root)
    return requests.unknown_requested_eans(logs.baskets, logs.details, snap.prices)


def batch_basket_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every logged basket answered against the current snapshot, ranked per request."""
    _, _, snap = _current(spark, root)
    cp = chains.chain_min_price(snap.prices, snap.merchants)
    return requests.batch_basket_comparison(RequestLogs.read(spark, root).baskets, cp)


def basket_savings(spark: SparkSession, root: str) -> DataFrame:
    """Per logged basket, the gap between the cheapest and dearest complete chain."""
    return requests.basket_savings(batch_basket_comparison(spark, root))


def two_stop_baskets(spark: SparkSession, root: str) -> DataFrame:
    """For every logged basket, the one or two chains that together sell all of it most cheaply."""
    from gondola.operators.two_stops import two_stop_baskets as two_stops

    _, _, snap = _current(spark, root)
    return two_stops(RequestLogs.read(spark, root).baskets, chains.chain_min_price(snap.prices, snap.merchants))


def chain_substitutes(spark: SparkSession, root: str, min_similarity: float = 0.5) -> DataFrame:
    """For every product in a logged basket, the closest substitute in each chain that lacks it."""
    from gondola.operators.substitutes import chain_substitutes as substitutes

    _, _, snap = _current(spark, root)
    offers = chains.chain_min_price(snap.prices, snap.merchants)
    return substitutes(RequestLogs.read(spark, root).baskets, snap.prices, offers, min_similarity)


def batch_product_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every logged product-detail call answered against the current snapshot."""
    _, _, snap = _current(spark, root)
    return requests.batch_product_detail(RequestLogs.read(spark, root).details, snap.prices, snap.merchants)


def batch_product_search(spark: SparkSession, root: str) -> DataFrame:
    """Every logged search answered against the current snapshot, ranked per request."""
    _, _, snap = _current(spark, root)
    return requests.batch_product_search(RequestLogs.read(spark, root).searches, snap.prices)


def zero_result_searches(spark: SparkSession, root: str) -> DataFrame:
    """Logged non-blank searches that match no product."""
    _, _, snap = _current(spark, root)
    return requests.zero_result_searches(RequestLogs.read(spark, root).searches, snap.prices)


def search_suggestions(spark: SparkSession, root: str, limit: int = lookup.DEFAULT_SEARCH_LIMIT) -> DataFrame:
    """For every search phrase that found nothing, the ``limit`` product descriptions closest in spelling."""
    from gondola.operators.suggestions import search_suggestions as suggest

    _, _, snap = _current(spark, root)
    missed = requests.zero_result_searches(RequestLogs.read(spark, root).searches, snap.prices)
    return suggest(missed, snap.prices, limit)


def best_value_search(spark: SparkSession, root: str, limit: int = lookup.DEFAULT_SEARCH_LIMIT) -> DataFrame:
    """For every phrase that users search for, matching products ranked by price per kilo, litre or piece."""
    from gondola.operators.value import best_value_search as best_value

    _, _, snap = _current(spark, root)
    return best_value(RequestLogs.read(spark, root).searches, snap.prices, snap.merchants, limit)


# ------------------------------------------------------------ snapshots and upserts


def snapshot_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current archive's three tables as one snapshot; one row per table with its row count."""
    from gondola.plans.snapshot import publish_snapshot, validate_archive
    from gondola.plans.storage import fresh_dir

    feed = Feed.read(spark, root)
    archive = current_archive(feed)
    validate_archive(feed, archive)
    return publish_snapshot(spark, fresh_dir(spark, "snapshot-publish"), archive, snapshot_from_feed(feed, archive))


def product_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current snapshot and return its product table, which searches read instead of all price lines."""
    from gondola.plans.snapshot import TABLE_PRODUCTS, publish_snapshot, read_side_table, validate_archive
    from gondola.plans.storage import fresh_dir

    feed = Feed.read(spark, root)
    archive = current_archive(feed)
    validate_archive(feed, archive)
    out = fresh_dir(spark, "product-catalogue")
    publish_snapshot(spark, out, archive, snapshot_from_feed(feed, archive))
    return read_side_table(spark, out, TABLE_PRODUCTS)


def product_master(spark: SparkSession, root: str) -> DataFrame:
    """One record per product over all retailers and days, with the name and brand that most retailers use."""
    from gondola.operators.products import product_master as master

    return master(extract_prices(Feed.read(spark, root), lineage=("inner_zip", "feed_date", "productos_marca")))


def ean_point_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current snapshot clustered by EAN, then fetch every stored row of the most requested EAN."""
    from gondola.plans.snapshot import ean_point_lookup as lookup_ean
    from gondola.plans.snapshot import publish_snapshot, validate_archive
    from gondola.plans.storage import fresh_dir

    feed = Feed.read(spark, root)
    archive = current_archive(feed)
    validate_archive(feed, archive)
    snap = snapshot_from_feed(feed, archive)
    target = fresh_dir(spark, "snapshot-lookup")
    publish_snapshot(spark, target, archive, snap)
    return lookup_ean(spark, target, most_requested_ean(RequestLogs.read(spark, root).details))


def current_prices_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every archive into the current-prices table in landing order, then read it."""
    from gondola.plans.storage import fresh_dir
    from gondola.plans.upsert import current_prices, upsert_current_prices

    feed = Feed.read(spark, root)
    table = fresh_dir(spark, "current-prices")
    for archive in archives_by_landing(feed):
        upsert_current_prices(spark, table, extract_prices(feed, archive, lineage=("feed_date",)))
    return current_prices(spark, table)


def price_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Merge every archive into the price history in landing order; one row per interval of a branch's product price."""
    from gondola.plans.intervals import merge_prices
    from gondola.plans.intervals import price_intervals as intervals
    from gondola.plans.storage import fresh_dir

    feed = Feed.read(spark, root)
    table = fresh_dir(spark, "price-intervals")
    for archive in archives_by_landing(feed):
        merge_prices(spark, table, extract_prices(feed, archive, lineage=("feed_date",)))
    return intervals(spark, table)


def ean_description_components(spark: SparkSession, root: str) -> DataFrame:
    """EANs linked by shared folded descriptions, grouped into connected components."""
    from gondola.operators.components import ean_description_components as components

    _, _, snap = _current(spark, root)
    return components(snap.prices)


# ------------------------------------------------------------ streaming


def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    from gondola.plans.storage import fresh_dir

    base = fresh_dir(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def streaming_request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly request counts kept by a checkpointed stream over the logs."""
    from gondola.sources.feed import stream_table
    from gondola.streaming.requests import read_request_counts, start_request_counts

    out, ckpt = _stream_dirs(spark, "request-counts")
    q = start_request_counts(
        stream_table(spark, root, "search_requests"),
        stream_table(spark, root, "basket_requests"),
        stream_table(spark, root, "detail_requests"),
        out,
        ckpt,
    )
    q.awaitTermination()
    return read_request_counts(spark, out)


def streaming_price_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable price lines appended to a table by a checkpointed stream."""
    from gondola.sources.feed import stream_table
    from gondola.streaming.feeds import start_price_quarantine

    out, ckpt = _stream_dirs(spark, "price-quarantine")
    feed = Feed.read(spark, root)
    q = start_price_quarantine(stream_table(spark, root, "feed_prices"), feed.members, out, ckpt)
    q.awaitTermination()
    return spark.read.parquet(out)


def streaming_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Retailer ZIPs whose lines arrived after a newer feed day, from a stream."""
    from gondola.sources.feed import stream_table
    from gondola.streaming.feeds import read_late_lines, start_landings

    out, ckpt = _stream_dirs(spark, "late-lines")
    q = start_landings(stream_table(spark, root, "feed_prices"), out, ckpt)
    q.awaitTermination()
    return read_late_lines(spark, out)


def live_snapshot_stream(spark: SparkSession, root: str) -> DataFrame:
    """The live price snapshot kept by a stream: each retailer's newest feed day."""
    from gondola.sources.feed import stream_table
    from gondola.streaming.live import live_prices, start_live_prices

    out, ckpt = _stream_dirs(spark, "live-snapshot")
    feed = Feed.read(spark, root)
    q = start_live_prices(spark, stream_table(spark, root, "feed_prices"), feed.members, out, ckpt)
    q.awaitTermination()
    return live_prices(spark, out, all_landed=True)


def streaming_chain_min_prices(spark: SparkSession, root: str) -> DataFrame:
    """Chain minima over the live snapshot, kept up to date by streams."""
    from gondola.sources.feed import stream_table
    from gondola.streaming.live import live_chain_min_prices, start_live_merchants, start_live_prices

    out, ckpt = _stream_dirs(spark, "live-chain-minima")
    feed = Feed.read(spark, root)
    qm = start_live_merchants(spark, stream_table(spark, root, "feed_merchants"), feed.members, out, f"{ckpt}/m")
    qm.awaitTermination()
    qp = start_live_prices(
        spark, stream_table(spark, root, "feed_prices"), feed.members, out, f"{ckpt}/p", keep_minima=True
    )
    qp.awaitTermination()
    return live_chain_min_prices(spark, out, all_landed=True)


def asof_basket_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every logged basket answered against the prices live when it was asked."""
    from gondola.operators.asof import asof_basket_comparison as asof

    return asof(RequestLogs.read(spark, root).baskets, Feed.read(spark, root))
