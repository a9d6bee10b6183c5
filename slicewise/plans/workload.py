"""The raw tables of one source folder and the clean tables derived from them.

``Workload`` reads each raw table with its declared schema and builds the clean
layer lazily.  Derived DataFrames are memoised on the instance, so a report that
uses ``lines`` in two branches hands Catalyst one plan it can share
(``ReusedExchange``) instead of two copies.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from slicewise.operators import cleaning
from slicewise.sources.raw import read_raw


class Workload:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.source_dir, name)
        return self._raw[name]

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.clean_order_lines(self.raw("customer_orders"))

    @cached_property
    def recipes(self) -> DataFrame:
        return cleaning.parse_recipes(self.raw("pizza_recipes"))

    @cached_property
    def menu(self) -> DataFrame:
        return cleaning.menu_names(self.raw("pizza_names"))

    @cached_property
    def toppings(self) -> DataFrame:
        return cleaning.topping_names(self.raw("pizza_toppings"))

    @cached_property
    def fixed_log(self) -> DataFrame:
        return cleaning.apply_delivery_fixes(self.raw("runner_orders"), self.raw("delivery_fixes"))

    @cached_property
    def order_starts(self) -> DataFrame:
        return cleaning.order_starts(self.lines)

    @cached_property
    def deliveries(self) -> DataFrame:
        parsed = cleaning.parse_log(self.fixed_log, self.order_starts.select("order_id", "order_start"))
        return cleaning.one_row_per_order(parsed)

    @cached_property
    def logged_deliveries(self) -> DataFrame:
        """Deliveries as logged, without the manual corrections."""
        parsed = cleaning.parse_log(self.raw("runner_orders"), self.order_starts.select("order_id", "order_start"))
        return cleaning.one_row_per_order(parsed)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Runner, pickup or none, and cancellation of each order, without a scan of the lines."""
        return cleaning.delivery_outcomes(self.fixed_log)

    @cached_property
    def order_deliveries(self) -> DataFrame:
        """Deliveries with the order facts of their lines, from one aggregation of lines."""
        parsed = cleaning.parse_log(self.fixed_log, self.order_starts)
        return cleaning.one_row_per_order(parsed, keep_order_facts=True)

    @property
    def ratings(self) -> DataFrame:
        return self.raw("runner_rating")

    @property
    def runners(self) -> DataFrame:
        return self.raw("runners")


class CleanWorkload(Workload):
    """A workload whose clean tables were already written by the load-and-clean job."""

    def __init__(self, spark: SparkSession, source_dir: str, clean_dir: str):
        super().__init__(spark, source_dir)
        self.clean_dir = clean_dir.rstrip("/")

    @cached_property
    def lines(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.clean_dir}/lines")

    @cached_property
    def recipes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.clean_dir}/recipes")

    @cached_property
    def order_starts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.clean_dir}/starts")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.clean_dir}/deliveries")

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.deliveries

    @cached_property
    def order_deliveries(self) -> DataFrame:
        return self.deliveries
