"""Shared, lazily built inputs of every plan.

``RetailData`` reads the raw tables of one folder and exposes the derived
frames most plans start from (clean lines, train lines, interaction edges,
deduplicated catalog). Each is built once per object, so one plan that needs
clean lines in several places still cleans them through a single lineage.

Clean lines, interaction edges and the larger campaign frames are written once
per Spark application and data folder to the shared checkpoint folder: every
query over the same folder then reads only the columns it needs of them, no
executor keeps them in memory, and a lost executor costs nothing.
``release(spark)`` deletes them, so that the next query writes them anew.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import cleaning, next_basket
from basketlab.session import discard, materialize
from basketlab.sources.tables import Tables


_SHARED: dict[tuple[str, str, str], DataFrame] = {}


def shared(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """The stored frame ``name`` of ``data_dir``, written on first use in this application."""
    key = (spark.sparkContext.applicationId, data_dir, name)
    if key not in _SHARED:
        _SHARED[key] = materialize(build())
    return _SHARED[key]


def release(spark: SparkSession) -> None:
    """Delete every frame stored for this application; results that still read one of them must be written before."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _SHARED if k[0] == app]:
        discard(_SHARED.pop(key))


class RetailData:
    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir, fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.tables.table(name)

    @cached_property
    def clean(self) -> DataFrame:
        return shared(self.spark, self.data_dir, "clean",
                      lambda: cleaning.clean_transactions(self.tables.basket_lines))

    @cached_property
    def train(self) -> DataFrame:
        return cleaning.train_lines(self.clean)

    @cached_property
    def catalog(self) -> DataFrame:
        return cleaning.clean_products(self.tables.products)

    @cached_property
    def edges(self) -> DataFrame:
        return shared(self.spark, self.data_dir, "edges",
                      lambda: next_basket.interaction_edges(self.train))
