"""Audits of the landed feed: what the archives hold and what the load does to it.

These jobs explain query answers (why a chain drops out, why a product shows
up twice) and guard the load (an archive without retailer ZIPs or price files
must not replace the current snapshot).  They read the listing and the line
tables; every per-line step is a filter, projection or partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.functions.ids import clean_id
from gondola.functions.prices import parse_price, price_problem, trimmed_price_text
from gondola.functions.text import split_header
from gondola.schema import (
    BRANCH_COLUMNS,
    PRICE_COLUMNS,
    RAW_PRICE_COLUMNS,
    TABLE_BRANCHES,
    TABLE_MERCHANTS,
    TABLE_PRICES,
)
from gondola.sources.extract import PRICE_ID_COLUMNS
from gondola.sources.feed import Feed
from gondola.sources.routing import (
    inner_zip_worklist,
    is_inner_zip,
    member_routing,
    retailer_zips,
    routed_lines,
    unrouted_lines,
)

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Keys every price header must carry for prices to join their chain.
PRICE_JOIN_KEYS = ("productos_ean", "id_comercio", "id_bandera")

PROBLEM_NO_INNER_ZIP = "no_inner_zip"
PROBLEM_NO_PRICE_MEMBER = "no_price_member"
PROBLEM_NO_MERCHANT_MEMBER = "no_merchant_member"
PROBLEM_NO_BRANCH_MEMBER = "no_branch_member"
PROBLEM_PRICE_KEY_MISSING = "price_key_missing"
BLOCKING_PROBLEMS = (PROBLEM_NO_INNER_ZIP, PROBLEM_NO_PRICE_MEMBER)


def _next_midnight_micros(feed_date: Column) -> Column:
    """Microseconds since the epoch of midnight UTC after ``feed_date`` (time-zone independent)."""
    return (F.unix_date(feed_date).cast("long") + 1) * MICROS_PER_DAY


def late_inner_zips(members: DataFrame) -> DataFrame:
    """Retailer ZIPs that landed at or after midnight UTC ending their feed day."""
    z = retailer_zips(members)
    late_by = F.unix_micros("published_at") - _next_midnight_micros(F.col("feed_date"))
    return z.where(late_by >= 0).select(
        "archive", "inner_zip", "feed_date", "published_at", (late_by / MICROS_PER_HOUR).alias("hours_late")
    )


def archive_freshness(members: DataFrame) -> DataFrame:
    """Per archive: feed day, listed retailer ZIPs, first and last landing, and how many landed late."""
    z = members.where(F.col("member_path").isNull() & is_inner_zip(F.col("inner_zip")))
    late = F.unix_micros("published_at") >= _next_midnight_micros(F.col("feed_date"))
    return z.groupBy("archive").agg(
        F.min("feed_date").alias("feed_date"),
        F.count(F.lit(1)).alias("inner_zips"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        F.count(F.when(late, True)).alias("late_inner_zips"),
    )


def header_conformance(members: DataFrame) -> DataFrame:
    """Per routed member: normalised header, allow-listed columns it lacks, extra columns it has."""
    routed = member_routing(members).withColumn("normalised_columns", split_header(F.col("header")))
    allow = (
        F.when(F.col("table_kind") == TABLE_PRICES, F.array(*[F.lit(c) for c in PRICE_COLUMNS]))
        .when(F.col("table_kind") == TABLE_BRANCHES, F.array(*[F.lit(c) for c in BRANCH_COLUMNS]))
    )
    cols = F.coalesce(F.col("normalised_columns"), F.array().cast("array<string>"))
    empty = F.array().cast("array<string>")
    missing = F.when(
        F.col("table_kind") == TABLE_MERCHANTS, empty
    ).otherwise(F.filter(allow, lambda c: ~F.array_contains(cols, c)))
    extra = F.when(
        F.col("table_kind") == TABLE_MERCHANTS, empty
    ).otherwise(F.filter(cols, lambda c: ~F.array_contains(allow, c)))
    return routed.select(
        "archive", "inner_zip", "table_kind", "member_path", "normalised_columns",
        missing.alias("missing"), extra.alias("extra"),
    )


def archive_validation(members: DataFrame) -> DataFrame:
    """One row per (archive, inner_zip, problem); a clean archive has no rows."""
    archives = members.select("archive").distinct()
    zips = retailer_zips(members).select("archive", "inner_zip")
    no_zip = archives.join(zips, "archive", "left_anti").select(
        "archive", F.lit(None).cast("string").alias("inner_zip"), F.lit(PROBLEM_NO_INNER_ZIP).alias("problem")
    )
    routing = member_routing(members)
    kinds = routing.groupBy("archive", "inner_zip").agg(F.collect_set("table_kind").alias("kinds"))
    per_zip = zips.join(kinds, ["archive", "inner_zip"], "left").withColumn(
        "kinds", F.coalesce("kinds", F.array().cast("array<string>"))
    )
    lacks = per_zip.select(
        "archive",
        "inner_zip",
        F.explode(
            F.filter(
                F.array(
                    F.when(~F.array_contains("kinds", TABLE_PRICES), F.lit(PROBLEM_NO_PRICE_MEMBER)),
                    F.when(~F.array_contains("kinds", TABLE_MERCHANTS), F.lit(PROBLEM_NO_MERCHANT_MEMBER)),
                    F.when(~F.array_contains("kinds", TABLE_BRANCHES), F.lit(PROBLEM_NO_BRANCH_MEMBER)),
                ),
                lambda p: p.isNotNull(),
            )
        ).alias("problem"),
    )
    header = F.coalesce(split_header(F.col("header")), F.array().cast("array<string>"))
    key_missing = F.exists(F.array(*[F.lit(k) for k in PRICE_JOIN_KEYS]), lambda k: ~F.array_contains(header, k))
    keys = routing.where((F.col("table_kind") == TABLE_PRICES) & key_missing).select(
        "archive", "inner_zip", F.lit(PROBLEM_PRICE_KEY_MISSING).alias("problem")
    )
    return no_zip.unionByName(lacks).unionByName(keys)


def blocking_problems(validation: DataFrame) -> DataFrame:
    return validation.where(F.col("problem").isin(*BLOCKING_PROBLEMS))


def feed_manifest_audit(feed: Feed) -> DataFrame:
    """Every archive entry with its normalised header, routed table and line count."""
    routed = member_routing(feed.members).groupBy("archive", "inner_zip", "member_path").agg(
        F.min("table_kind").alias("routed_table")
    )
    keys = ["archive", "inner_zip", "member_path"]
    counts = (
        feed.prices.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .unionByName(feed.branches.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
        .unionByName(feed.merchants.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
        .groupBy(*keys)
        .agg(F.sum("n").alias("line_count"))
    )
    m = feed.members
    return (
        m.join(routed, keys, "left")
        .join(counts, keys, "left")
        .select(
            "entry_id",
            "archive",
            "inner_zip",
            "member_path",
            "entry_order",
            split_header(F.col("header")).alias("header_columns"),
            "routed_table",
            F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        )
    )


def stale_member_lines(feed: Feed) -> DataFrame:
    """Price lines in members the load never reads, counted per member."""
    return (
        unrouted_lines(feed.prices, feed.members, TABLE_PRICES)
        .groupBy("archive", "inner_zip", "member_path")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def id_cleaning(feed: Feed) -> DataFrame:
    """Every distinct raw identifier per column, its cleaned form and its line count."""

    def cells(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
        # Partial counts per table before the union keep the shuffle to distinct values.
        stacked = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])
            ).alias("cell")
        ).select("cell.*")
        return stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("lines"))

    both = ("id_comercio", "id_bandera")
    counts = (
        cells(feed.prices, (*both, "id_sucursal", "id_producto", "productos_ean"))
        .unionByName(cells(feed.branches, (*both, "id_sucursal")))
        .unionByName(cells(feed.merchants, both))
        .groupBy("column_name", "raw_value")
        .agg(F.sum("lines").cast("long").alias("lines"))
    )
    return counts.select("column_name", "raw_value", clean_id("raw_value").alias("cleaned"), "lines")


def routed_price_lines(feed: Feed, archive: str | None) -> DataFrame:
    return routed_lines(feed.prices, feed.members, TABLE_PRICES, archive)


def duplicate_price_lines(feed: Feed, archive: str) -> DataFrame:
    """Groups of routed price lines whose eleven raw fields repeat within an inner ZIP."""
    keys = ["inner_zip", *RAW_PRICE_COLUMNS]
    return (
        routed_price_lines(feed, archive)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _clean(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: clean_id(c) for c in cols})


def orphan_price_lines(feed: Feed, archive: str) -> DataFrame:
    """Price lines whose (merchant, banner) pair no merchant line of the archive carries."""
    prices = _clean(routed_price_lines(feed, archive), ("id_comercio", "id_bandera", "productos_ean"))
    merchants = (
        _clean(routed_lines(feed.merchants, feed.members, TABLE_MERCHANTS, archive), ("id_comercio", "id_bandera"))
        .select("id_comercio", "id_bandera")
        .distinct()
    )
    cond = (prices.id_comercio == merchants.id_comercio) & (prices.id_bandera == merchants.id_bandera)
    return prices.join(merchants, cond, "left_anti").select("line_id", "id_comercio", "id_bandera", "productos_ean")


BRANCH_KEY = ("id_comercio", "id_bandera", "id_sucursal")


def _branch_triples(feed: Feed, archive: str) -> DataFrame:
    return _clean(routed_lines(feed.branches, feed.members, TABLE_BRANCHES, archive), BRANCH_KEY)


def _null_safe_never(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = None
    for c in cols:
        term = left[c] == right[c]
        cond = term if cond is None else cond & term
    return cond


def price_lines_without_branch(feed: Feed, archive: str) -> DataFrame:
    """Price lines per branch that the archive's branch files do not list; lines are counted before the join."""
    prices = _clean(routed_price_lines(feed, archive), BRANCH_KEY)
    counts = prices.groupBy("inner_zip", *BRANCH_KEY).agg(F.count(F.lit(1)).alias("lines"))
    branches = _branch_triples(feed, archive).select(*BRANCH_KEY).distinct()
    return counts.join(branches, _null_safe_never(counts, branches, BRANCH_KEY), "left_anti")


def branches_without_prices(feed: Feed, archive: str) -> DataFrame:
    prices = _clean(routed_price_lines(feed, archive), BRANCH_KEY)
    counting = (
        prices.where(parse_price("productos_precio_lista") > 0).select(*BRANCH_KEY).distinct()
    )
    branches = _branch_triples(feed, archive).groupBy(*BRANCH_KEY).agg(F.min("inner_zip").alias("inner_zip"))
    return branches.join(counting, _null_safe_never(branches, counting, BRANCH_KEY), "left_anti").select(
        *BRANCH_KEY, "inner_zip"
    )


def shared_chain_names(feed: Feed, archive: str) -> DataFrame:
    """Chain names carried by more than one merchant pair (they pool in chain queries)."""
    m = _clean(routed_lines(feed.merchants, feed.members, TABLE_MERCHANTS, archive), ("id_comercio", "id_bandera"))
    return (
        m.groupBy("comercio_bandera_nombre")
        .agg(
            F.count_distinct(F.struct("id_comercio", "id_bandera")).alias("pair_count"),
            F.array_sort(F.collect_set("id_comercio")).alias("merchants"),
        )
        .where(F.col("pair_count") > 1)
    )


def description_variants(prices: DataFrame) -> DataFrame:
    """EANs spelled with more than one description (exact text)."""
    return (
        prices.where(F.col("productos_ean").isNotNull() & F.col("productos_descripcion").isNotNull())
        .groupBy("productos_ean")
        .agg(F.array_sort(F.collect_set("productos_descripcion")).alias("descriptions"))
        .where(F.size("descriptions") > 1)
        .select("productos_ean", F.size("descriptions").cast("long").alias("variants"), "descriptions")
    )


def price_quarantine(lines: DataFrame) -> DataFrame:
    """Routed price lines whose list price is missing, unparsable or not positive."""
    reason = price_problem("productos_precio_lista")
    cols = [c for c in ("line_id", "archive", "inner_zip") if c in lines.columns]
    return lines.select(
        *cols,
        "productos_ean",
        F.col("productos_precio_lista").alias("raw_price"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def snapshot_load_audit(feed: Feed, archive: str) -> DataFrame:
    """Per retailer ZIP: lines loaded per table, prices nulled, IDs changed, lines skipped."""
    work = inner_zip_worklist(feed.members, archive).select("inner_zip")
    prices = routed_price_lines(feed, archive)
    raw_price = F.col("productos_precio_lista")
    nulled = parse_price(raw_price).isNull()
    unparsable = nulled & (trimmed_price_text(raw_price) != "")
    changed = [
        F.when(F.col(c).isNotNull() & ~clean_id(c).eqNullSafe(F.col(c)), 1).otherwise(0) for c in PRICE_ID_COLUMNS
    ]
    price_stats = prices.groupBy("inner_zip").agg(
        F.count(F.lit(1)).alias("price_lines"),
        F.count(F.when(nulled, True)).alias("null_prices"),
        F.count(F.when(unparsable, True)).alias("unparsable_prices"),
        F.sum(sum(changed[1:], changed[0])).alias("cleaned_id_cells"),
    )

    def line_count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("inner_zip").agg(F.count(F.lit(1)).alias(name))

    branches = line_count(routed_lines(feed.branches, feed.members, TABLE_BRANCHES, archive), "branch_lines")
    merchants = line_count(routed_lines(feed.merchants, feed.members, TABLE_MERCHANTS, archive), "merchant_lines")
    skipped = line_count(unrouted_lines(feed.prices, feed.members, TABLE_PRICES, archive), "skipped_lines")
    out = work.join(price_stats, "inner_zip", "left").join(branches, "inner_zip", "left")
    out = out.join(merchants, "inner_zip", "left").join(skipped, "inner_zip", "left")
    cols = ["price_lines", "branch_lines", "merchant_lines", "null_prices", "unparsable_prices",
            "cleaned_id_cells", "skipped_lines"]
    return out.select("inner_zip", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def feed_preview(feed: Feed, archive: str, inner_zip: str, n: int = 5) -> DataFrame:
    """First ``n`` raw lines of the routed price file of one retailer ZIP."""
    if n < 0:
        raise ValueError("n must be at least 0")
    lines = routed_price_lines(feed, archive).where(F.col("inner_zip") == F.lit(inner_zip))
    return lines.select("line_id", *RAW_PRICE_COLUMNS).orderBy("line_id").limit(n)


def product_attributes(feed: Feed, archive: str) -> DataFrame:
    """EAN, description, brand and product id of every routed price line (no de-duplication)."""
    return routed_price_lines(feed, archive).select(
        clean_id("productos_ean").alias("productos_ean"),
        "productos_descripcion",
        "productos_marca",
        clean_id("id_producto").alias("id_producto"),
    )


def brand_product_counts(attributes: DataFrame) -> DataFrame:
    return (
        attributes.where(F.col("productos_marca").isNotNull())
        .groupBy("productos_marca")
        .agg(F.count_distinct("productos_ean").alias("products"), F.count(F.lit(1)).alias("lines"))
    )


def approx_distinct_eans_per_archive(feed: Feed, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cleaned EANs listed by each archive."""
    lines = routed_price_lines(feed, None)
    return lines.groupBy("archive").agg(
        F.approx_count_distinct(clean_id("productos_ean"), rsd).cast("double").alias("eans_estimate")
    )
