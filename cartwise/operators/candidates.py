"""Candidate add-ons for a cart: the restaurant's menu minus the cart.

Candidates are drawn per snapshot by popularity without replacement, and the
items the customer went on to buy are forced in afterwards (so a snapshot
may carry more than the sample size; the candidate set depends on the label,
a leak that :func:`sample_audit` exposes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.cleaning import category_or_empty, known_veg_flag, preference_match
from cartwise.functions.draws import draw_key, keyed_uniform, text_hash, uniform_of, weighted_sample_key
from cartwise.operators.joins import dimension_join

N_CANDIDATES = 40
SEED = 42
# A menu item as a candidate; items are ordered by these columns, so by item id.
MENU_COLUMNS = ["candidate_item_id", "candidate_price", "candidate_category", "candidate_popularity", "_item_veg"]


def candidate_menu(menu_items: DataFrame) -> DataFrame:
    """Menu rows as candidates: price, category (empty when unknown), popularity (0 when null)."""
    return menu_items.select(
        "restaurant_id",
        F.col("item_id").alias("candidate_item_id"),
        F.col("price").alias("candidate_price"),
        category_or_empty("category").alias("candidate_category"),
        F.coalesce(F.col("popularity_score"), F.lit(0.0)).alias("candidate_popularity"),
        known_veg_flag("veg_or_nonveg").alias("_item_veg"),
    )


def whole_menus(menu_items: DataFrame) -> DataFrame:
    """restaurant_id and ``menu``, all its items by item id."""
    return candidate_menu(menu_items).groupBy("restaurant_id").agg(
        F.array_sort(F.collect_list(F.struct(*MENU_COLUMNS))).alias("menu"))


def candidate_pool(snapshots: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Every item of the snapshot's restaurant that is not in its cart.

    ``snapshots`` needs ``snapshot_id``, ``restaurant_id`` and ``cart_item_ids``;
    its other columns are carried along.  A hot restaurant is split over
    several tasks by :func:`dimension_join` when the menu is too big to broadcast.
    """
    joined = dimension_join(snapshots, candidate_menu(menu_items), "restaurant_id", "inner",
                            salt_cols=["snapshot_id"], keep_salt=True)
    return joined.where(~F.array_contains("cart_item_ids", F.col("candidate_item_id")))


def label_candidates(pool: DataFrame) -> DataFrame:
    """Add ``label`` (bought in the final order) and ``matches_user_veg_pref``."""
    return pool.withColumns({
        "label": F.array_contains("final_item_ids", F.col("candidate_item_id")).cast("int"),
        "matches_user_veg_pref": preference_match("veg_preference", "_item_veg"),
    })


def sample_rank(pool: DataFrame, seed: int = SEED, salt: str = "cand",
                weight: str = "candidate_popularity") -> DataFrame:
    """Rank each snapshot's candidates for weighted sampling without replacement.

    Positive weights first by ``-ln(u) / w``; zero weights after them by ``u``.
    The window is partitioned by (order_id, snapshot_id): a snapshot lies in one
    order, and a pool joined to a broadcast menu is already partitioned by
    order, so no shuffle is added.  A pool joined to a large menu by a salted
    shuffle carries ``_salt`` and is partitioned by (restaurant_id, _salt);
    the window then includes both, which that partitioning satisfies.
    """
    u = keyed_uniform(seed, salt, "snapshot_id", "candidate_item_id")
    part = ["order_id", "snapshot_id"] if "order_id" in pool.columns else ["snapshot_id"]
    if "_salt" in pool.columns:
        part = ["restaurant_id", "_salt"] + part
    w = Window.partitionBy(*part).orderBy(
        F.col("_key").asc_nulls_last(), F.col("_u").asc(), F.col("candidate_item_id").asc())
    return (pool.withColumn("_u", u)
            .withColumn("_key", weighted_sample_key(F.col("_u"), F.col(weight)))
            .withColumn("sample_rank", F.row_number().over(w))
            .drop("_u", "_key", "_salt"))


def draw_from_menu(carts: DataFrame, n: int = N_CANDIDATES, seed: int = SEED, salt: str = "cand") -> DataFrame:
    """The candidates of :func:`inject_positives` as places on the cart's ``menu``, from 0.

    Adds ``_pool`` (the menu minus the cart), ``_shown`` (the first ``n`` by the order of
    :func:`sample_rank`) and ``_bought``; carts without a candidate are left out.
    A pool of at most ``n`` candidates is taken whole, so it needs no draws.  What the keys of
    a cart's draws have in common is put together once per cart, not per candidate.
    """
    pool = F.filter(
        F.transform("menu", lambda item, place: F.struct(
            place.alias("place"), item["candidate_item_id"].alias("id"), item["candidate_popularity"].alias("weight"))),
        lambda c: ~F.array_contains("cart_item_ids", c["id"]))

    def turn(c: Column) -> Column:
        u = uniform_of(text_hash(F.concat("_draw", c["id"].cast("string"))))
        return F.struct(F.coalesce(c["weight"] <= 0, F.lit(True)).alias("last"),
                        F.coalesce(weighted_sample_key(u, c["weight"]), u).alias("key"), c["place"].alias("place"))

    keys = F.transform("_pool", turn)
    first = F.when(F.size("_pool") <= n, F.col("_pool")["place"]).otherwise(F.slice(F.sort_array(keys), 1, n)["place"])
    bought = F.filter("_pool", lambda c: F.array_contains("final_item_ids", c["id"]))["place"]
    some = F.exists("menu", lambda item: ~F.array_contains("cart_item_ids", item["candidate_item_id"]))
    return (carts.where(some).withColumns({"_pool": pool, "_draw": draw_key(seed, salt, "snapshot_id", F.lit(""))})
            .withColumns({"_shown": first, "_bought": bought}).drop("_draw"))


def in_table(n: int = N_CANDIDATES) -> Column:
    """True for the first ``n`` sampled candidates and for every bought candidate."""
    return (F.col("sample_rank") <= n) | (F.col("label") == 1)


def inject_positives(ranked: DataFrame, n: int = N_CANDIDATES) -> DataFrame:
    """Keep the first ``n`` sampled candidates plus every bought candidate."""
    return ranked.where(in_table(n))


def remaining_positives(snapshots: DataFrame) -> DataFrame:
    """Per snapshot, distinct final items not already in the cart."""
    return snapshots.select(
        "snapshot_id",
        F.explode(F.array_except("final_item_ids", "cart_item_ids")).alias("item_id"))


def sample_audit(ranked: DataFrame, n: int = N_CANDIDATES) -> DataFrame:
    """Per snapshot: pool size, sample size, positives in the pool and those forced in."""
    return ranked.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("pool_size"),
        F.sum(F.col("label")).cast("long").alias("positives_in_pool"),
        F.count(F.when((F.col("label") == 1) & (F.col("sample_rank") > n), 1))
        .alias("positives_added"),
    ).select(
        "snapshot_id", "pool_size",
        F.least(F.col("pool_size"), F.lit(n)).cast("long").alias("n_sampled"),
        "positives_in_pool", "positives_added",
        (F.least(F.col("pool_size"), F.lit(n)) + F.col("positives_added")).cast("long")
        .alias("n_rows"))


def audit_from_carts(carts: DataFrame, n: int = N_CANDIDATES) -> DataFrame:
    """:func:`sample_audit` from the counts in a stored training table.

    A snapshot keeps min(n, pool) sampled rows plus the positives drawn
    later, so the positives forced in are its rows beyond the sample.
    """
    n_sampled = F.least(F.col("pool_size"), F.lit(n)).cast("long")
    return carts.select(
        "snapshot_id", "pool_size", n_sampled.alias("n_sampled"),
        F.col("n_positives").alias("positives_in_pool"),
        (F.col("n_candidates") - n_sampled).alias("positives_added"),
        F.col("n_candidates").alias("n_rows"))
