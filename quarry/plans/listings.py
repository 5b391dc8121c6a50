"""Rental listings: search documents, inverted index, search, browse,
facets, text metrics and listing-table upkeep.

A search service answers one request at a time from an index; here the same
questions are joins and aggregates over the listing tables, so a whole
batch of requests (or every owner at once) is one Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.functions.text import query_tokens, tokens
from quarry.functions.timefmt import utc_date, utc_instant
from quarry.operators.ranking import top_k_per_group
from quarry.operators.scan import keyed_positions
from quarry.sources.tables import read_table

# Rent bands (monthly price) and area bands (m2) of the search form.
PRICE_EDGES = (1000, 3000)
AREA_EDGES = (30, 50)
# Fields the keyword search looks in, and the fields of the text index.
KEYWORD_FIELDS = ["title", "traffic", "district", "round_service",
                  "subway_line_name", "subway_station_name"]
INDEX_FIELDS = ["title", "traffic", "round_service", "description", "layout_desc",
                "subway_line_name", "subway_station_name"]
SUGGEST_FIELDS = ["title", "layout_desc", "round_service", "description",
                  "subway_line_name", "subway_station_name"]
DETAIL_FIELDS = ["description", "layout_desc", "traffic", "round_service",
                 "subway_line_name", "subway_station_name", "rent_way"]


def city_key(col: Column) -> Column:
    return F.lower(F.trim(col))


def first_detail(detail: DataFrame) -> DataFrame:
    """The detail row with the smallest id of every listing id."""
    cols = [c for c in detail.columns if c not in ("house_id",)]
    return (detail.groupBy("house_id")
            .agg(F.min_by(F.struct(*cols), "id").alias("_d"))
            .select("house_id", "_d.*"))


# ---------------------------------------------------------------- documents

def listing_documents(house: DataFrame, detail: DataFrame) -> DataFrame:
    """One nested search document per listing that has a detail row."""
    tags = F.coalesce(
        F.array_sort(F.array_distinct(F.filter(F.transform("tags", lambda t: F.lower(F.trim(t))),
                                               lambda t: t.isNotNull()))),
        F.array().cast("array<string>"))
    d = first_detail(detail).select("house_id", *DETAIL_FIELDS)
    return (house.join(d, house["id"] == d["house_id"])
            .select("house_id", "title", "price", "area", "status",
                    city_key(F.col("city_en_name")).alias("city"),
                    F.col("region_en_name").alias("region"), "district", "direction",
                    "distance_to_subway", "rent_way", "description", "layout_desc", "traffic",
                    "round_service", "subway_line_name", "subway_station_name",
                    "create_time", "last_update_time", tags.alias("tags")))


def field_texts(house: DataFrame, detail: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Long table (house_id, field, text) of the listings' text fields: the
    title from the listing, the rest from its first detail row."""
    d = first_detail(detail).join(house.select(F.col("id").alias("house_id")), "house_id", "left_semi")
    parts = []
    if "title" in fields:
        parts.append(house.select(F.col("id").alias("house_id"), F.lit("title").alias("field"),
                                  F.col("title").alias("text")))
    rest = [f for f in fields if f != "title"]
    if rest:
        stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("text"))
                                      for f in rest]))
        parts.append(d.select("house_id", stacked.alias("_f")).select("house_id", "_f.field", "_f.text"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("text").isNotNull())


def term_postings(house: DataFrame, detail: DataFrame) -> DataFrame:
    """Inverted index: (term, house_id, field) with tf and 0-based positions."""
    texts = field_texts(house, detail, INDEX_FIELDS)
    exploded = texts.select("house_id", "field", F.posexplode(tokens(F.col("text"))).alias("pos", "term"))
    return (exploded.groupBy("term", "house_id", "field")
            .agg(F.count(F.lit(1)).cast("int").alias("tf"),
                 F.sort_array(F.collect_list(F.col("pos").cast("int"))).alias("positions")))


# ---------------------------------------------------------------- text stats

def listing_tf_idf(detail: DataFrame) -> DataFrame:
    """tf * ln((N + 1) / (df + 1)) per (detail id, term) of descriptions."""
    docs = detail.filter(F.col("description").isNotNull()).select("id", "description")
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    tf = (docs.select("id", F.explode(tokens(F.col("description"))).alias("term"))
          .groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (tf.join(df, "term")
            .select("id", "term", "tf", "df",
                    (F.col("tf") * F.log((n_docs + 1) / (F.col("df") + 1))).alias("weight")))


def listing_word_count(detail: DataFrame) -> DataFrame:
    """Occurrences of each single-space-separated word of descriptions."""
    words = F.explode(F.split(F.col("description"), " ", -1)).alias("word")
    return (detail.filter(F.col("description").isNotNull()).select(words)
            .filter(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def listing_title_metrics(house: DataFrame, term: str = "mormizel") -> DataFrame:
    """Per city: listings, longest title word (code points), words equal to
    ``term`` ignoring case, and mean words per title."""
    words = F.filter(F.split(F.col("title"), r"(?U)\s+", -1), lambda w: w != "")
    per = house.select(city_key(F.col("city_en_name")).alias("city"), words.alias("w"))
    per = per.select("city",
                     F.size("w").alias("n"),
                     F.array_max(F.transform("w", lambda x: F.length(x))).alias("longest"),
                     F.size(F.filter("w", lambda x: F.lower(x) == term.lower())).alias("hits"))
    return (per.groupBy("city")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.max("longest").cast("int").alias("longest_word"),
                 F.sum("hits").cast("long").alias("mentions"),
                 F.avg("n").alias("mean_words")))


def listing_rollup(house: DataFrame) -> DataFrame:
    """Listings and mean rent per (city, region) with a subtotal per city
    and a grand total; ``grouping_id`` has city as the high bit (1 = rolled
    up), so a region that is null in the data is told from a subtotal."""
    return (house.withColumn("city", city_key(F.col("city_en_name")))
            .withColumn("region", F.col("region_en_name"))
            .rollup("city", "region")
            .agg(F.grouping_id().cast("long").alias("grouping_id"), F.count(F.lit(1)).alias("listings"),
                 F.avg("price").alias("mean_price")))


def price_standing(house: DataFrame) -> DataFrame:
    """For every listing, the listings of its city priced at least as high
    (itself and equal prices included). Counts per (city, price) are summed
    from the top price down, so only one row per distinct price of a city is
    ordered, however many listings the city holds."""
    d = house.select("id", city_key(F.col("city_en_name")).alias("city"), "price")
    per_price = d.groupBy("city", "price").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("city").orderBy(F.desc("price")).rowsBetween(Window.unboundedPreceding, 0)
    at_least = per_price.select("city", "price", F.sum("_n").over(w).alias("listings_at_least"))
    return d.join(at_least, ["city", "price"]).select("id", "city", "price", "listings_at_least")


def listing_price_pivot(house: DataFrame) -> DataFrame:
    """Listings per city in half-open rent bands, one wide row per city."""
    lo, hi = PRICE_EDGES
    p = F.col("price")
    return (house.groupBy(city_key(F.col("city_en_name")).alias("city"))
            .agg(F.count_if(p < lo).alias("lt_1000"),
                 F.count_if((p >= lo) & (p < hi)).alias("from_1000_to_3000"),
                 F.count_if(p >= hi).alias("ge_3000")))


def order_statistics(df: DataFrame, columns: Sequence[str], ranks: Sequence[int],
                     median: bool = True) -> DataFrame:
    """Exact k-th smallest value (1-based, duplicates counted) of each
    column, for each k in ``ranks`` (plus ceil(n/2) with ``median``) with
    k <= n. Only one row per distinct (column, value) is ever ordered, so
    no task sees the raw rows of a column."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                  F.col(c).cast("long").alias("value"))
                                         for c in columns])).alias("_c")).select("_c.*")
    long = long.filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("column_name").orderBy("value")
    cum = counts.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    totals = counts.groupBy("column_name").agg(F.sum("_n").alias("_total"))
    ks = F.array(*[F.lit(k).cast("long") for k in ranks])
    if median:
        ks = F.array_union(ks, F.array(F.ceil(F.col("_total") / 2).cast("long")))
    wanted = (totals.select("column_name", "_total", F.explode(ks).alias("k"))
              .filter(F.col("k") <= F.col("_total")))
    return (cum.join(F.broadcast(wanted), "column_name")
            .filter((F.col("_cum") - F.col("_n") < F.col("k")) & (F.col("k") <= F.col("_cum")))
            .select("column_name", "k", "value"))


# ---------------------------------------------------------------- search

def page(df: DataFrame, order: Sequence[Column], offset: int, size: int) -> DataFrame:
    """Rows at positions ``offset+1 .. offset+size`` of ``order`` (which must
    be total), with ``position`` and ``total`` (all matching rows). Only the
    first ``offset+size`` rows are ever sorted together (a bounded top-k)."""
    total = df.select(F.count(F.lit(1))).scalar()
    head = df.orderBy(*order).limit(offset + size)
    ranked = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.filter(F.col("position") > offset).withColumn("total", total)


def search_listings(docs: DataFrame, city: str, keywords: str, region: str = "*",
                    price: tuple[int, int] | None = None, area: tuple[int, int] | None = None,
                    direction_above: int = 0, rent_way_above: int = -1,
                    sort: str = "price", ascending: bool = True,
                    offset: int = 0, size: int = 5) -> DataFrame:
    """Approved listings of a city matching the filters and any keyword
    token in the keyword fields, sorted by a whitelisted field then id."""
    if sort not in ("price", "area", "create_time", "last_update_time", "distance_to_subway"):
        raise ValueError(f"cannot sort by {sort}")
    if not 1 <= size <= 100:
        raise ValueError(f"a page holds 1 to 100 listings, not {size}")
    cand = docs.filter((F.col("status") == 1) & (F.col("city") == city.strip().lower()))
    if region != "*":
        cand = cand.filter(F.col("region") == region)
    if price:
        cand = cand.filter(F.col("price").between(*price))
    if area:
        cand = cand.filter(F.col("area").between(*area))
    cand = cand.filter((F.col("direction") > direction_above) & (F.col("rent_way") > rent_way_above))
    wanted = sorted(set(query_tokens(keywords)))
    text = F.concat_ws(" ", *[F.col(f) for f in KEYWORD_FIELDS])
    matched = cand.filter(F.arrays_overlap(tokens(text), F.array(*[F.lit(w) for w in wanted])))
    key = F.col(sort).asc() if ascending else F.col(sort).desc()
    out = page(matched, [key, F.col("house_id").asc()], offset, size)
    return out.select("position", "house_id", "price", "area", "title", "total")


def browse_listings(house: DataFrame, city: str, offset: int, size: int,
                    sort: str = "distance_to_subway") -> DataFrame:
    """Public browse: approved listings of a city, ordered by ``sort`` then
    id; an unknown distance (-1) is left out when sorting by distance."""
    cand = house.filter((F.col("status") == 1) & (city_key(F.col("city_en_name")) == city.strip().lower()))
    if sort == "distance_to_subway":
        cand = cand.filter(F.col("distance_to_subway") != -1)
    out = page(cand, [F.col(sort).asc(), F.col("id").asc()], offset, size)
    return out.select("position", "id", "distance_to_subway", "price", "title", "total")


def owner_listings(house: DataFrame, start: str, end: str, title_part: str,
                   exclude_status: int = 3) -> DataFrame:
    """Every owner's non-deleted listings created in [start, end) whose
    title contains ``title_part`` (any case), numbered newest first."""
    cand = house.filter((F.col("status") != exclude_status)
                        & (F.col("create_time") >= utc_instant(start))
                        & (F.col("create_time") < utc_instant(end))
                        & F.lower(F.col("title")).contains(title_part.lower()))
    # Positions newest first; the split (descending day) keeps a large
    # owner's listings from collecting in one task.
    split = -F.unix_date(utc_date(F.col("create_time")))
    ranked = keyed_positions(cand, ["admin_id"], [F.col("create_time").desc(), F.col("id").asc()],
                             split, "pos")
    totals = cand.groupBy("admin_id").agg(F.count(F.lit(1)).alias("total"))
    return (ranked.join(totals, "admin_id")
            .select("admin_id", "id", F.col("pos").cast("int"), "status", "create_time", "total"))


def price_bands(price: Column) -> Column:
    """Labels of the inclusive search bands holding ``price`` (an edge
    price is in both neighbouring bands)."""
    lo, hi = PRICE_EDGES
    return F.filter(F.array(F.when(price <= lo, F.lit(f"*-{lo}")),
                            F.when((price >= lo) & (price <= hi), F.lit(f"{lo}-{hi}")),
                            F.when(price >= hi, F.lit(f"{hi}-*"))), lambda x: x.isNotNull())


def listing_facets(docs: DataFrame) -> DataFrame:
    """Approved listings per (city, facet, value) for region, rent way and
    price band, in one pass over the documents."""
    facets = F.concat(
        F.array(F.struct(F.lit("region").alias("facet"), F.coalesce("region", F.lit("none")).alias("value")),
                F.struct(F.lit("rent_way").alias("facet"), F.col("rent_way").cast("string").alias("value"))),
        F.transform(price_bands(F.col("price")),
                    lambda b: F.struct(F.lit("price").alias("facet"), b.alias("value"))))
    return (docs.filter(F.col("status") == 1)
            .select("city", F.explode(facets).alias("_f"))
            .groupBy("city", "_f.facet", "_f.value").agg(F.count(F.lit(1)).alias("listings"))
            .select("city", "facet", "value", "listings"))


def match_listings(docs: DataFrame, postings: DataFrame, must: str, must_fields: Sequence[str],
                   should: Sequence[str], phrase: Sequence[str], phrase_field: str,
                   must_not: str, price: tuple[int, int], status: int = 1) -> DataFrame:
    """Boolean matching over the postings of the few query terms only:
    ``must`` in one of ``must_fields``, at least one ``should`` term
    anywhere, ``phrase`` as adjacent positions in ``phrase_field``, no
    ``must_not`` anywhere; then term and range filters on the documents."""
    terms = {must, must_not, *should, *phrase}
    p = postings.filter(F.col("term").isin(*terms))
    # Where the phrase would start if each word stood at its place in it; all
    # words must agree on one start.
    def starts(word: str, place: int) -> Column:
        positions = F.flatten(F.collect_list(F.when(F.col("term") == word, F.col("positions"))))
        return F.transform(positions, lambda at: at - place)

    phrase_hits = (p.filter((F.col("field") == phrase_field) & F.col("term").isin(*phrase))
                   .groupBy("house_id").agg(reduce(F.array_intersect, [starts(w, i) for i, w in enumerate(phrase)]).alias("_starts"))
                   .filter(F.size("_starts") > 0).select("house_id"))
    flags = (p.groupBy("house_id")
             .agg(F.bool_or((F.col("term") == must) & F.col("field").isin(*must_fields)).alias("_must"),
                  F.count_distinct(F.when(F.col("term").isin(*should), F.col("term"))).alias("should_hits"),
                  F.bool_or(F.col("term") == must_not).alias("_not")))
    cand = docs.filter((F.col("status") == status) & F.col("price").between(*price)).select("house_id")
    return (cand.join(flags, "house_id").join(phrase_hits, "house_id")
            .filter(F.col("_must") & (F.col("should_hits") >= 1) & ~F.col("_not"))
            .select("house_id", F.col("should_hits").cast("int")))


def score_listings(docs: DataFrame, queries: Sequence[str], k: int = 10,
                   k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """BM25 (Robertson and Zaragoza, 2009) over title + description; top
    ``k`` per query by score, ties by id. Only query terms are counted, so
    the per-document work is one token pass."""
    qrows = sorted({(q, t) for q in queries for t in query_tokens(q)})
    qterms = sorted({t for _, t in qrows})
    text = F.concat_ws(" ", F.col("title"), F.col("description"))
    d = docs.select("house_id", tokens(text).alias("_t"))
    stats = d.select(F.count(F.lit(1)).alias("n"), F.avg(F.size("_t")).alias("avglen")).first()
    n_docs, avglen = stats["n"], stats["avglen"]
    lens = d.select("house_id", F.size("_t").alias("len"))
    tf = (d.select("house_id", F.explode("_t").alias("term")).filter(F.col("term").isin(*qterms))
          .groupBy("house_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    spark = docs.sparkSession
    qdf = spark.createDataFrame(qrows, "query string, term string")
    idf = F.log(1 + (F.lit(n_docs) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    part = (F.col("tf") * (k1 + 1)) / (F.col("tf") + k1 * (1 - b + b * F.col("len") / F.lit(avglen)))
    scored = (tf.join(F.broadcast(dfreq), "term").join(lens, "house_id")
              .join(F.broadcast(qdf), "term")
              .groupBy("query", "house_id").agg(F.sum(idf * part).alias("score"))
              .filter(F.col("score") > 0))
    top = top_k_per_group(scored, ["query"], [F.desc("score"), F.asc("house_id")], k)
    return top.select("query", F.col("rank").cast("int"), "house_id", "score")


def autocomplete(house: DataFrame, detail: DataFrame, prefixes: Sequence[str], k: int = 5) -> DataFrame:
    """Up to ``k`` completions per prefix: non-numeric tokens of 2+
    characters and whole district names, ranked by listings holding them.
    Prefix matching is an equi-join on each candidate's leading characters."""
    texts = field_texts(house, detail, SUGGEST_FIELDS)
    toks = texts.select("house_id", F.explode(tokens(F.col("text"))).alias("candidate"))
    districts = house.select(F.col("id").alias("house_id"), F.lower(F.col("district")).alias("candidate"))
    cands = (toks.unionByName(districts)
             .filter((F.length("candidate") >= 2) & ~F.col("candidate").rlike(r"^[0-9]+$")))
    counts = cands.groupBy("candidate").agg(F.count_distinct("house_id").alias("doc_count"))
    spark = house.sparkSession
    pref = spark.createDataFrame([(p.lower(), len(p)) for p in prefixes], "prefix string, plen int")
    lengths = sorted({len(p) for p in prefixes})
    heads = counts.select("candidate", "doc_count",
                          F.explode(F.array(*[F.struct(F.lit(n).alias("plen"),
                                                       F.substring("candidate", 1, n).alias("prefix"))
                                              for n in lengths])).alias("_h"))
    heads = heads.select("candidate", "doc_count", "_h.plen", "_h.prefix")
    matched = heads.join(F.broadcast(pref), ["prefix", "plen"]).filter(F.length("candidate") >= F.col("plen"))
    top = top_k_per_group(matched, ["prefix"], [F.desc("doc_count"), F.asc("candidate")], k)
    return top.select("prefix", F.col("rank").cast("int"), F.col("candidate").alias("suggestion"), "doc_count")


def hot_listings(house: DataFrame, events: DataFrame, k: int = 10) -> DataFrame:
    """Per city board, the ``k`` listings with most distinct finished
    viewings, ties by id."""
    finished = (events.filter(F.col("kind") == "finish").select("event_id", "house_id").distinct()
                .groupBy("house_id").agg(F.count(F.lit(1)).alias("score")))
    boards = house.select(F.col("id").alias("house_id"), city_key(F.col("city_en_name")).alias("city"))
    scored = finished.join(boards, "house_id")
    top = top_k_per_group(scored, ["city"], [F.desc("score"), F.asc("house_id")], k)
    return top.select("city", F.col("rank").cast("int"), "house_id", "score")


def reference_check(house: DataFrame, detail: DataFrame, events: DataFrame) -> DataFrame:
    """One row per broken reference between listings, details and events."""
    ids = house.select(F.col("id").alias("house_id"))
    orphan_detail = (detail.join(ids, "house_id", "left_anti")
                     .select(F.lit("orphan_detail").alias("issue"), F.col("id").alias("ref_id"), "house_id"))
    missing = (ids.join(detail.select("house_id"), "house_id", "left_anti")
               .select(F.lit("missing_detail").alias("issue"), F.col("house_id").alias("ref_id"), "house_id"))
    off_line = (detail.filter(F.col("subway_line_id").isNotNull() & F.col("subway_station_id").isNotNull()
                              & (F.floor(F.col("subway_station_id") / 100) != F.col("subway_line_id")))
                .select(F.lit("station_off_line").alias("issue"), F.col("id").alias("ref_id"), "house_id"))
    orphan_event = (events.filter(F.col("house_id").isNotNull()).select("event_id", "house_id").distinct()
                    .join(ids, "house_id", "left_anti")
                    .select(F.lit("orphan_event").alias("issue"), F.col("event_id").alias("ref_id"), "house_id"))
    return orphan_detail.unionByName(missing).unionByName(off_line).unionByName(orphan_event)


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, folder: str):
    return read_table(spark, folder, "house"), read_table(spark, folder, "house_detail")


def run_listing_documents(spark: SparkSession, folder: str) -> DataFrame:
    return listing_documents(*_tables(spark, folder))


def run_term_postings(spark: SparkSession, folder: str) -> DataFrame:
    return term_postings(*_tables(spark, folder))


def run_listing_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    return listing_tf_idf(read_table(spark, folder, "house_detail"))


def run_listing_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return listing_word_count(read_table(spark, folder, "house_detail"))


def run_listing_title_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return listing_title_metrics(read_table(spark, folder, "house"))


def run_listing_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return listing_rollup(read_table(spark, folder, "house"))


def run_listing_price_standing(spark: SparkSession, folder: str) -> DataFrame:
    return price_standing(read_table(spark, folder, "house"))


def run_listing_price_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return listing_price_pivot(read_table(spark, folder, "house"))


def run_listing_order_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return order_statistics(read_table(spark, folder, "house"), ["price", "area", "watch_times"],
                            [1, 10, 100, 1000])


def run_search_listings(spark: SparkSession, folder: str) -> DataFrame:
    docs = listing_documents(*_tables(spark, folder))
    return search_listings(docs, city="northvale", keywords="osklum riverside", region="*",
                           price=PRICE_EDGES, area=AREA_EDGES, direction_above=0, rent_way_above=-1,
                           sort="price", ascending=True, offset=0, size=5)


def run_browse_listings(spark: SparkSession, folder: str) -> DataFrame:
    return browse_listings(read_table(spark, folder, "house"), "northvale", offset=20, size=10)


def run_owner_listings(spark: SparkSession, folder: str) -> DataFrame:
    return owner_listings(read_table(spark, folder, "house"), "2026-01-01", "2026-07-01", "mor")


def run_listing_facets(spark: SparkSession, folder: str) -> DataFrame:
    return listing_facets(listing_documents(*_tables(spark, folder)))


def run_match_listings(spark: SparkSession, folder: str) -> DataFrame:
    house, detail = _tables(spark, folder)
    return match_listings(listing_documents(house, detail), term_postings(house, detail),
                          must="mormizel", must_fields=["title", "description"],
                          should=["linash", "osklum"], phrase=["mormizel", "mormizel"],
                          phrase_field="title", must_not="vexdor", price=(1000, 5000))


def run_score_listings(spark: SparkSession, folder: str) -> DataFrame:
    docs = listing_documents(*_tables(spark, folder))
    return score_listings(docs, ["quiet balcony", "mormizel linash", "osklum station"])


def run_listing_autocomplete(spark: SparkSession, folder: str) -> DataFrame:
    return autocomplete(*_tables(spark, folder), ["mo", "li", "os", "station", "zz"])


def run_hot_listings(spark: SparkSession, folder: str) -> DataFrame:
    return hot_listings(read_table(spark, folder, "house"), read_table(spark, folder, "house_events"))


def run_listing_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    house, detail = _tables(spark, folder)
    return reference_check(house, detail, read_table(spark, folder, "house_events"))
