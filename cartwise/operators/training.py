"""The labelled training table: one row per cart snapshot and sampled candidate.

It is stored with one row per cart, which is several times smaller: the cart's columns and one
bit per item of its restaurant's menu that tells whether the item is a candidate.  The menus are
joined when the rows are read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.cleaning import preference_match
from cartwise.functions.draws import keyed_hash, uniform_of
from cartwise.functions.timefn import hour_of_day, weekday_monday0
from cartwise.operators.joins import dimension_join, input_bytes, is_small
from cartwise.operators.quantiles import kth_smallest
from cartwise.operators import baskets as B
from cartwise.operators import candidates as C
from cartwise.sources.schemas import TRAINING_COLUMNS

# A cart's own columns in the stored table, besides its ids and its diner's preference.
CART_COLUMNS = ["order_timestamp", "user_id", "restaurant_id", "cart_value", "cart_item_count",
                "has_drink", "has_dessert"]
# Menu items whose bits share one number.
BLOCK = 64
# Orders of one restaurant that one task gets when menus are too large to broadcast: some two million candidates.
ORDERS_PER_TASK = 20_000
# Stored bytes of carts that one task gets when rows are grouped by cart: some two million candidates.
TASK_BYTES = 2 << 20


def snapshot_table(food_orders: DataFrame, order_lines: DataFrame, menu_items: DataFrame,
                   diners: DataFrame, prefixes=B.PREFIXES) -> DataFrame:
    """Cart snapshots of every eligible order, with cart and order features.

    Lines are aggregated per order before the order context is joined, so
    lines of orders without a timestamp or absent from the orders feed drop
    out at the join; the result equals building baskets from filtered lines.
    """
    lines = B.enrich_order_lines(order_lines.where(F.col("item_id").isNotNull()), menu_items)
    carts = B.order_carts(B.sequence_baskets(lines), prefixes)
    snaps = B.cart_snapshots(carts, prefixes)
    return B.snapshot_features(snaps, B.order_context(food_orders, diners, order_lines))


def ranked_candidates(snapshots: DataFrame, menu_items: DataFrame,
                      seed: int = C.SEED) -> DataFrame:
    """The labelled candidate pool with each candidate's sample rank."""
    pool = C.label_candidates(C.candidate_pool(snapshots, menu_items))
    return C.sample_rank(pool, seed=seed)


def build_training_table(food_orders: DataFrame, order_lines: DataFrame,
                         menu_items: DataFrame, diners: DataFrame,
                         n_candidates: int = C.N_CANDIDATES, seed: int = C.SEED,
                         order_ids: DataFrame | None = None) -> DataFrame:
    """The 17-column training table.

    ``order_ids`` (a one-column DataFrame) restricts the build to those orders
    before any expansion; ids, draws and labels do not depend on it.
    """
    if order_ids is not None:
        keys = order_ids.select("order_id")
        # A sample's size is bounded by its n; larger key sets are shuffled.
        if is_small(keys):
            keys = F.broadcast(keys)
        food_orders = food_orders.join(keys, "order_id", "left_semi")
        order_lines = order_lines.join(keys, "order_id", "left_semi")
    snaps = snapshot_table(food_orders, order_lines, menu_items, diners)
    ranked = ranked_candidates(snaps, menu_items, seed)
    return C.inject_positives(ranked, n_candidates).select(*TRAINING_COLUMNS)


def build_training_carts(food_orders: DataFrame, order_lines: DataFrame, menu_items: DataFrame,
                         diners: DataFrame) -> DataFrame:
    """The training table with one row per cart; :func:`candidate_rows` gives its rows.

    Each cart's candidates are drawn inside its own row, so no candidate is shuffled,
    sorted among those of other carts or spilled.
    """
    snaps = snapshot_table(food_orders, order_lines, menu_items, diners)
    carts = dimension_join(snaps, C.whole_menus(menu_items), "restaurant_id", salt_cols=["order_id"],
                           rows_per_task=ORDERS_PER_TASK, counts=food_orders.groupBy("restaurant_id").count())
    drawn = C.draw_from_menu(carts).withColumn("_kept", F.array_union("_shown", "_bought"))
    blocks = F.sequence(F.lit(0), F.floor((F.size("menu") - 1) / BLOCK).cast("int"))
    return drawn.select(
        "order_id", "snapshot_id", "veg_preference", *CART_COLUMNS,
        *[F.size(places).cast("long").alias(name) for places, name in (
            ("_pool", "pool_size"), ("_kept", "n_candidates"), ("_bought", "n_positives"))],
        F.transform(blocks, lambda block: F.struct(
            place_bits("_kept", block).alias("shown"), place_bits("_bought", block).alias("bought"))).alias("candidates"),
        "menu")


def place_bits(places: Column | str, block: Column) -> Column:
    """A number with one bit set for each of ``places`` that lies in the given block of the menu."""
    one = F.lit(1).cast("long")
    return F.aggregate(
        F.filter(places, lambda p: F.floor(p / BLOCK) == block), F.lit(0).cast("long"),
        lambda bits, p: bits.bitwiseOR(F.call_function("shiftleft", one, p % BLOCK)))


def with_menus(carts: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Stored carts with their restaurants' menus, as :func:`candidate_rows` needs them."""
    return dimension_join(carts.drop("menu"), C.whole_menus(menu_items), "restaurant_id", salt_cols=["snapshot_id"])


def beside_menus(carts: DataFrame, menu_items: DataFrame) -> DataFrame:
    """:func:`with_menus` for carts that are stored with their menus.

    A merge join leaves the carts sorted by restaurant, so that repeated menus compress to
    almost nothing, and Spark splits those of a busy one.
    """
    return carts.drop("menu").join(C.whole_menus(menu_items).hint("merge"), "restaurant_id")


def candidate_rows(carts: DataFrame) -> DataFrame:
    """The 17-column training table from carts with their menus."""
    items = carts.select("*", F.posexplode("menu").alias("_place", "_item"))
    bits = F.col("candidates")[F.expr(f"_place DIV {BLOCK}").cast("int")]
    at = F.col("_place") % BLOCK
    return items.where(F.getbit(bits["shown"], at) == 1).select(
        "*", "_item.*", hour_of_day("order_timestamp").alias("hour_of_day"),
        weekday_monday0("order_timestamp").alias("weekday"),
        preference_match("veg_preference", "_item._item_veg").alias("matches_user_veg_pref"),
        F.getbit(bits["bought"], at).cast("int").alias("label")).select(*TRAINING_COLUMNS)


def rows_by_cart(carts: DataFrame, menu_items: DataFrame) -> DataFrame:
    """:func:`candidate_rows` for steps that work cart by cart, partitioned by snapshot_id.

    The carts are shuffled before they get their menus, some 50 bytes each instead of all
    their candidates, and dealt over more tasks as they grow.
    """
    tasks = max(math.ceil((input_bytes(carts) or 0) / TASK_BYTES),
                int(carts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = carts.drop("menu").repartition(tasks, "snapshot_id")
    return candidate_rows(with_menus(dealt, menu_items))


def sample_rows(df: DataFrame, key: str, n: int, seed: int = C.SEED,
                salt: str = "order") -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement, with their draw ``u``.

    Every row gets the keyed draw; the rows with the n smallest draws (ties
    by key) are kept.  The n-th smallest draw is found by histogram passes
    over the draws' integers (counts only reach the driver), then one
    filter keeps the rows below it; only rows tied with it, a handful, are
    ordered.  No task ever merges per-partition samples.
    """
    drawn = df.withColumn("_h", keyed_hash(seed, salt, key)).persist()
    try:
        total = drawn.count()
        if total <= n:
            chosen = drawn
        else:
            cut = kth_smallest(drawn, F.col("_h"), n - 1)
            below = drawn.where(F.col("_h") < F.lit(cut))
            short = n - below.count()
            ties = drawn.where(F.col("_h") == F.lit(cut)).orderBy(key).limit(short)
            chosen = below.unionByName(ties)
        out = chosen.withColumn("u", uniform_of(F.col("_h"))).drop("_h")
        return out.checkpoint()
    finally:
        drawn.unpersist()


def sample_groups(rows: DataFrame, key: str, n: int, seed: int = C.SEED,
                  salt: str = "group") -> DataFrame:
    """All rows of ``min(n, groups)`` groups of ``key``, chosen as by :func:`sample_rows`.

    At most n keys are chosen, n a small parameter, so they are broadcast.
    """
    chosen = sample_rows(rows.select(key).distinct(), key, n, seed, salt).select(key)
    return rows.join(F.broadcast(chosen), key, "left_semi")


def label_balance(rows: DataFrame) -> DataFrame:
    """Rows, positives, negatives and the positive rate of a training table."""
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("n_positive"),
    ).select(
        "n_rows", "n_positive",
        (F.col("n_rows") - F.col("n_positive")).alias("n_negative"),
        F.try_divide(F.col("n_positive"), F.col("n_rows")).cast("double").alias("positive_rate"))


def label_balance_from_headers(headers: DataFrame) -> DataFrame:
    """:func:`label_balance` from snapshot headers (one row per snapshot, not per candidate)."""
    return headers.agg(
        F.coalesce(F.sum("n_candidates"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("n_positives"), F.lit(0)).cast("long").alias("n_positive"),
    ).select(
        "n_rows", "n_positive",
        (F.col("n_rows") - F.col("n_positive")).alias("n_negative"),
        F.try_divide(F.col("n_positive"), F.col("n_rows")).cast("double").alias("positive_rate"))
