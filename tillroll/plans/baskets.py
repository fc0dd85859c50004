"""What users buy together, and what to recommend to them.

Users and products may have keys of any type that sorts. :func:`numbered_purchases` gives them short ones,
which is what counts when purchases are many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.keys import packed_key, unpacked_key
from tillroll.operators.rows import dense_row_index
from tillroll.session import ensure_checkpoint_dir

# Products of one user that a task pairs at once; a user who bought more is spread over many tasks.
CHUNK_PRODUCTS = 256
PARTNERS = 10
RECOMMENDATIONS = 5
# One in so many purchases is hidden from learning when recommendations are measured.
FOLD = 5


def purchases(orders: DataFrame) -> DataFrame:
    """Distinct ``user_uuid, product_code`` of the order rows that carry both."""
    return _with_both_keys(orders).distinct()


def _with_both_keys(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("user_uuid").isNotNull() & F.col("product_code").isNotNull()).select("user_uuid", "product_code")


def is_hidden(fold: int = FOLD) -> Column:
    """True for every ``fold``-th purchase, by a hash."""
    return F.pmod(F.xxhash64("user_uuid", "product_code"), F.lit(fold)) == 0


def numbered_products(orders: DataFrame, available: DataFrame) -> DataFrame:
    """``product_code, number, available`` of all products bought or available; numbers rise with the codes."""
    codes = _with_both_keys(orders).select("product_code", F.lit(False).alias("available")) \
        .unionByName(available.select("product_code", F.lit(True).alias("available"))) \
        .groupBy("product_code").agg(F.max("available").alias("available"))
    return _numbered(codes.orderBy("product_code"), "number").withColumn("number", F.col("number").cast("int"))


def numbered_purchases(orders: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`purchases` with packed users and the numbers of ``products``, and whether each :func:`is_hidden`.

    The rows of a user lie together.
    """
    rows = _with_both_keys(orders).withColumn("hidden", is_hidden()).join(products, "product_code")
    return rows.groupBy(packed_key(rows, "user_uuid").alias("user_uuid")) \
        .agg(F.collect_set(F.struct(F.col("number").alias("product_code"), "hidden")).alias("bought")) \
        .select("user_uuid", F.inline("bought"))


def named_recommendations(found: DataFrame, products: DataFrame) -> DataFrame:
    """Recommendations from :func:`numbered_purchases` with the users' and products' own keys."""
    return found.withColumnRenamed("product_code", "number").join(products, "number") \
        .select(unpacked_key(found, "user_uuid").alias("user_uuid"), "rank", "product_code")


def shared_buyers(bought: DataFrame) -> DataFrame:
    """``first_code, second_code, shared_buyers`` for every two products that a user bought both of.

    Pairs are counted where a user's products lie, so the shuffle grows with the number of different
    pairs of products, not with the pairs of each user. Products of a user who bought many are cut into
    chunks of bounded size, and every two chunks are dealt out as a row of their own.
    """
    users = bought.groupBy("user_uuid").agg(F.sort_array(F.collect_list("product_code")).alias("products"))
    few = F.size("products") <= CHUNK_PRODUCTS
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(CHUNK_PRODUCTS))
    lows = users.where(~few).select("user_uuid", "products", F.explode(starts).alias("low"))
    highs = lows.withColumn("high", F.explode(F.sequence("low", F.size("products"), F.lit(CHUNK_PRODUCTS))))
    chunks = highs.select("user_uuid", "low", "high", F.slice("products", F.col("low"), CHUNK_PRODUCTS).alias("left"),
                          F.slice("products", F.col("high"), CHUNK_PRODUCTS).alias("right")) \
        .repartition("user_uuid", "low", "high").select("left", "right")
    met = users.where(few).select(F.col("products").alias("left"), F.col("products").alias("right")).unionByName(chunks)
    pairs = met.select("right", F.explode("left").alias("first_code")).select("first_code", F.explode("right").alias("second_code"))
    return pairs.where("first_code < second_code").groupBy("first_code", "second_code").agg(F.count(F.lit(1)).alias("shared_buyers"))


def products_bought_together(bought: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """For every product the others with the most shared buyers: ``product_code, rank, other_code, shared_buyers``."""
    pairs = shared_buyers(bought)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("first_code").alias("product_code"), F.col("second_code").alias("other_code")),
        F.struct(F.col("second_code").alias("product_code"), F.col("first_code").alias("other_code")))).alias("way"), "shared_buyers")
    best = Window.partitionBy("product_code").orderBy(F.desc("shared_buyers"), "other_code")
    return both.select("way.*", "shared_buyers").withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= partners).select("product_code", "rank", "other_code", "shared_buyers")


def _numbered(ordered: DataFrame, name: str) -> DataFrame:
    """The rows with their place in the given order, from 0, as ``name``."""
    ensure_checkpoint_dir(ordered.sparkSession)
    # Ids rise with the order; the checkpoint keeps a lost task from dealing them anew.
    numbered = ordered.withColumn(name, F.monotonically_increasing_id()).checkpoint()
    return dense_row_index(numbered, name, name)


def _by_popularity(buyers: DataFrame, available: DataFrame) -> DataFrame:
    """``place, product_code``: available products from the most bought (place 0) on."""
    ordered = available.join(buyers, "product_code", "left").orderBy(F.col("buyers").desc_nulls_last(), "product_code")
    return _numbered(ordered, "place")


def recommend_products(bought: DataFrame, available: DataFrame, count: int = RECOMMENDATIONS) -> DataFrame:
    """Up to ``count`` available products per buying user that they haven't bought: ``user_uuid, rank, product_code``.

    ``available`` has distinct ``product_code``. A product scores the chances that buyers of the user's
    products bought it too, summed over those of which it is a frequent partner. Places that
    remain go to the most bought products. A user with n purchases can have bought n of these at
    most, so the first n + ``count`` are enough for anyone.

    Each purchase is sent to its user once, with the partners of its product; candidates arise and are
    ranked there.
    """
    buyers = bought.groupBy("product_code").agg(F.count(F.lit(1)).alias("buyers"))
    partners = products_bought_together(bought).join(available.withColumnRenamed("product_code", "other_code"), "other_code", "left_semi") \
        .groupBy("product_code").agg(F.collect_list(F.struct("other_code", "shared_buyers")).alias("partner")) \
        .join(buyers, "product_code").select("product_code", "buyers", F.col("partner.other_code"), F.col("partner.shared_buyers"))
    sent = bought.select("user_uuid", "product_code").join(partners, "product_code", "left").repartition("user_uuid")

    def candidate(product: Column | None = None, chance: Column | None = None, place: Column | None = None) -> Column:
        return F.struct(*[(F.lit(None) if c is None else c).alias(name) for name, c in
                          (("product_code", product), ("chance", chance), ("place", place))])

    liked = F.transform(F.arrays_zip("other_code", "shared_buyers"), lambda p: candidate(p["other_code"], p["shared_buyers"] / F.col("buyers")))
    # The n purchases of a user bring n + count places of popular products: the first brings 1 + count, each other one.
    nth = F.row_number().over(Window.partitionBy("user_uuid").orderBy("product_code")).cast("long")
    places = F.sequence(F.when(F.col("nth") == 1, F.lit(0).cast("long")).otherwise(F.col("nth") + count - 1), F.col("nth") + count - 1)
    # What a user owns comes without chance and place.
    offers = sent.withColumn("nth", nth).select("user_uuid", F.inline(F.concat(
        F.coalesce(liked, F.array()), F.array(candidate(F.col("product_code"))), F.transform(places, lambda p: candidate(place=p)))))
    largest = bought.groupBy("user_uuid").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("n"))
    popular = _by_popularity(buyers, available).join(F.broadcast(largest), F.col("place") < F.col("n") + count) \
        .select("place", F.col("product_code").alias("popular_code"))
    best = Window.partitionBy("user_uuid").orderBy(F.desc("score"), "product_code")
    owned = F.bool_or(F.col("chance").isNull() & F.col("place").isNull())
    return offers.join(F.broadcast(popular), "place", "left") \
        .select("user_uuid", F.coalesce("product_code", "popular_code").alias("product_code"), "chance", "place") \
        .where(F.col("product_code").isNotNull()).groupBy("user_uuid", "product_code") \
        .agg(F.coalesce(F.sum("chance"), -F.min("place").cast("double")).alias("score"), owned.alias("owned")).where(~F.col("owned")) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("user_uuid", "rank", "product_code")


def recommendation_quality(bought: DataFrame, available: DataFrame, count: int = RECOMMENDATIONS, fold: int = FOLD,
                           hide: Column | None = None) -> DataFrame:
    """How many hidden purchases are recommended, and how many random candidates would hit: ``hidden, found, by_chance``.

    Purchases that ``hide`` holds for are hidden from learning, by default those that :func:`is_hidden` names.
    """
    hide = is_hidden(fold) if hide is None else hide
    known, hidden = bought.where(~hide), bought.where(hide).join(available, "product_code", "left_semi")
    found = recommend_products(known, available, count).join(hidden, ["user_uuid", "product_code"], "left_semi")
    taken = known.join(available, "product_code", "left_semi").groupBy("user_uuid").agg(F.count(F.lit(1)).alias("taken"))
    total = available.agg(F.count(F.lit(1)).alias("total"))
    chance = hidden.join(known.select("user_uuid").distinct(), "user_uuid").groupBy("user_uuid").agg(F.count(F.lit(1)).alias("n")) \
        .join(taken, "user_uuid", "left").join(F.broadcast(total)) \
        .select("n", F.least(F.lit(1.0), count / (F.col("total") - F.coalesce("taken", F.lit(0)))).alias("share")) \
        .agg(F.sum("n").alias("hidden"), F.sum(F.col("n") * F.col("share")).alias("by_chance"))
    return chance.join(found.agg(F.count(F.lit(1)).alias("found"))).select("hidden", "found", "by_chance")
