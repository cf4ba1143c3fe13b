"""One marketplace snapshot and the tables every job derives from it.

``Marketplace`` reads the five raw feeds lazily and builds the shared
intermediate tables (basket lines, cart snapshots, the labelled candidate
pool, the training table and its time split) once per object.  The training
table is written to the shared folder under a digest of the input files, so later jobs on the same inputs read it instead of
rebuilding it, and its lineage is cut before the scoring and replay jobs.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import baskets as B
from cartwise.operators import splits as S
from cartwise.operators import training as T
from cartwise.sources import workspace as W
from cartwise.sources.tables import Feeds

RAW_TABLES = ["restaurants", "menu_items", "diners", "food_orders", "order_lines"]


# Names the folders of stored tables, rankers and streams.  Raise it when what they hold
# changes its meaning; other code changes keep them usable.
FORMAT_VERSION = 1


class Marketplace:
    """Raw feeds under ``base`` plus the derived tables the jobs share."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base
        self.feeds = Feeds(spark, base, fmt)

    # -- locations -------------------------------------------------------
    @cached_property
    def root(self) -> str:
        """This input's folder inside the shared folder."""
        digest = W.source_fingerprint(self.spark, self.base, RAW_TABLES, self.feeds.fmt)
        return os.path.join(W.shared_root(self.spark), W.APP_FOLDER, f"{digest}-{FORMAT_VERSION}")

    def _by_location(self, kind: str) -> str:
        where = os.path.abspath(self.base) if "://" not in self.base else self.base
        return os.path.join(W.shared_root(self.spark), W.APP_FOLDER, kind,
                            f"{W.fingerprint(where)}-{FORMAT_VERSION}")

    @cached_property
    def stream_root(self) -> str:
        """Folder of streaming state and outputs for this feed location.

        Keyed by the feed's location, not its content, so a stream restarted
        after new files arrive resumes from its checkpoint.
        """
        return self._by_location("streams")

    @cached_property
    def ranker_root(self) -> str:
        """Folder of the rankers fitted for this feed location, still found when orders arrive."""
        return self._by_location("rankers")

    @cached_property
    def nightly_root(self) -> str:
        """Folder of the nightly runs over this feed location."""
        return self._by_location("nightly")

    def output_path(self, name: str) -> str:
        """Folder of a published table (each write adds a version that replaces the last)."""
        return os.path.join(self.root, "tables", name)

    # -- raw feeds ---------------------------------------------------------
    @property
    def restaurants(self) -> DataFrame:
        return self.feeds.restaurants

    @property
    def menu_items(self) -> DataFrame:
        return self.feeds.menu_items

    @property
    def diners(self) -> DataFrame:
        return self.feeds.diners

    @property
    def food_orders(self) -> DataFrame:
        return self.feeds.food_orders

    @property
    def order_lines(self) -> DataFrame:
        return self.feeds.order_lines

    # -- baskets and snapshots --------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        """Distinct orders (exact repeats once)."""
        return B.distinct_orders(self.food_orders)

    @cached_property
    def lines(self) -> DataFrame:
        """Distinct order lines with catalogue columns."""
        return B.enrich_order_lines(self.order_lines, self.menu_items)

    @cached_property
    def basket_lines(self) -> DataFrame:
        return B.basket_lines(self.food_orders, self.order_lines, self.menu_items)

    @cached_property
    def sequenced(self) -> DataFrame:
        return B.sequence_baskets(self.basket_lines)

    @cached_property
    def snapshots(self) -> DataFrame:
        """Cart snapshots with order context, cart features, cart and final items."""
        return T.snapshot_table(self.food_orders, self.order_lines, self.menu_items, self.diners)

    @cached_property
    def ranked_pool(self) -> DataFrame:
        """The labelled candidate pool with each candidate's sample rank."""
        return T.ranked_candidates(self.snapshots, self.menu_items)

    # -- the training table and its split ----------------------------------
    def _build_carts(self) -> DataFrame:
        return T.build_training_carts(self.food_orders, self.order_lines, self.menu_items, self.diners).drop("menu")

    def rebuild_training(self) -> DataFrame:
        """Build the training table again and publish it as the newest version."""
        W.publish(self._build_carts(), self.output_path("training_by_cart"), compression="zstd")
        for name in ("training_carts", "training", "headers", "cutoff", "split", "test_rows", "train_rows",
                     "test_carts", "test_headers"):
            self.__dict__.pop(name, None)
        return self.training

    @cached_property
    def training_carts(self) -> DataFrame:
        """The training table as stored, one row per cart, built once and read from the shared folder."""
        return W.materialize(self.spark, self.output_path("training_by_cart"), self._build_carts, "zstd")

    @cached_property
    def training(self) -> DataFrame:
        """The 17-column training table."""
        return T.candidate_rows(T.with_menus(self.training_carts, self.menu_items))

    @cached_property
    def headers(self) -> DataFrame:
        """One row per training snapshot.

        The exact time cutoff and the value percentiles search these rows rather than
        the training rows (one per candidate).
        """
        return S.snapshot_headers(self.training_carts)

    @cached_property
    def cutoff(self):
        """Timestamp at position floor(0.8 n) among the n snapshot timestamps."""
        return S.snapshot_cutoff(self.headers)

    @cached_property
    def split(self) -> DataFrame:
        """snapshot_id, order_timestamp, split, cutoff for every training snapshot."""
        return S.label_split(self.headers, self.cutoff)

    @cached_property
    def test_rows(self) -> DataFrame:
        """Training rows of test-side snapshots.

        Rankers read these rows many times, so their carts are stored once more, with their
        menus.  A snapshot's side depends only on its order's timestamp, which every
        row carries, so this is a filter pushed into the scan, not a join.
        """
        carts = W.materialize(self.spark, self.output_path("test_carts_with_menus"),
                              lambda: T.beside_menus(self.test_carts, self.menu_items), "zstd")
        return T.candidate_rows(carts).where(S.is_test(self.cutoff))

    @cached_property
    def train_rows(self) -> DataFrame:
        """Training rows of train-side snapshots."""
        return self.training.where(~S.is_test(self.cutoff))

    @cached_property
    def test_carts(self) -> DataFrame:
        """Test-side snapshots as stored, one row each."""
        return self.training_carts.where(S.is_test(self.cutoff))

    def rows_by_cart(self, carts: DataFrame) -> DataFrame:
        """Training rows of ``carts``, all of a snapshot's in one task: for rankings and other steps per snapshot."""
        return T.rows_by_cart(carts, self.menu_items)

    @cached_property
    def test_headers(self) -> DataFrame:
        return self.headers.where(S.is_test(self.cutoff))

    @cached_property
    def timed_orders(self) -> DataFrame:
        """Distinct timed orders' keys, written once: the order split searches them."""
        return W.materialize(self.spark, self.output_path("timed_orders"),
                             lambda: B.timed_orders(self.food_orders).select(
                                 "order_id", "user_id", "order_timestamp"))

    @cached_property
    def order_split(self) -> DataFrame:
        return S.positional_split(self.timed_orders.select("order_id", "order_timestamp"))

