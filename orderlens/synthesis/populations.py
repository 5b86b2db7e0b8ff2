"""Uniform sampling of dimension table rows, with replacement."""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, sequence

from orderlens.functions.draws import RandomColumns
from orderlens.operators.dimensions import (
    distribution_centres,
    site_attributes,
    with_factory_names,
)
from orderlens.operators.grids import DateBuckets
from orderlens.operators.lookups import Measured, fits_broadcast, shuffled
from orderlens.operators.ranking import assign_sequential_ids
from orderlens.session import run_concurrently

PLACES_PER_TASK = 8


class Population(NamedTuple):
    """Dimension rows indexed from 0. Sampling is an equi-join on a uniform random index, so it has no hot keys.

    A single action indexes, materialises and measures ``members``, regardless of how many tables sample from them.
    """

    key: str
    members: Measured

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Population":
        return cls(key, assign_sequential_ids(df, key))

    @property
    def size(self) -> int:
        return self.members.size

    def draw_for(
        self,
        lines_df: DataFrame,
        rng: RandomColumns,
        num_partitions: int,
        date_buckets: DateBuckets | None = None,
    ) -> DataFrame:
        """Join each line to a random dimension row. The added columns are null if the dimension is empty.

        Small dimensions are broadcast; larger ones use a shuffle join. With ``date_buckets``, the shuffle
        co-partitions both sides by the bucket containing the line's ``order_date``.
        """
        lines_df = lines_df.withColumn(
            "position", rng.integer(self.key, 0, max(self.size, 1) - 1)
        )
        if fits_broadcast(self.members):
            return lines_df.join(broadcast(self.members.rows), "position", "left").drop(
                "position"
            )
        # Salt the join key, since shuffling on a low-cardinality key would leave most tasks idle.
        num_salts = math.ceil(PLACES_PER_TASK * num_partitions / max(self.size, 1))
        dim_df = self.members.rows.withColumn(
            "copy", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        lines_df = lines_df.withColumn("copy", (col("line_id") % num_salts).cast("int"))
        join_keys = ["position", "copy"]
        if date_buckets is None:
            # Set the partition count explicitly, or Spark would size partitions for the narrow pre-join rows.
            lines_df = lines_df.repartition(num_partitions, *join_keys)
        else:
            bucketed_df = lines_df.withColumn(
                "stretch", date_buckets.number(col("order_date"))
            )
            lines_df, dim_df = (
                date_buckets.deal(df, *join_keys).drop("stretch")
                for df in (bucketed_df, date_buckets.for_each(dim_df))
            )
            join_keys.append("task")
        return lines_df.join(shuffled(dim_df), join_keys, "left").drop(*join_keys)


class Catalog(NamedTuple):
    """The product, ship-to and distribution centre dimensions that order lines reference."""

    products: Population
    ship_tos: Population
    centres: Population

    @classmethod
    def of(
        cls, products_df: DataFrame, customers_df: DataFrame, locations_df: DataFrame
    ) -> "Catalog":
        """Materialise the three populations concurrently. ``products_df`` must have the risk columns its lines need."""
        dimensions = {
            "material": with_factory_names(products_df, locations_df),
            "ship_to_num": customers_df,
            "plnt_cd": site_attributes(distribution_centres(locations_df)),
        }
        population_builders = {
            key: partial(Population.of, df, key) for key, df in dimensions.items()
        }
        return cls(
            *run_concurrently(products_df.sparkSession, population_builders).values()
        )

    def draw_for(
        self,
        lines_df: DataFrame,
        rng: RandomColumns,
        num_partitions: int,
        date_buckets: DateBuckets | None = None,
    ) -> DataFrame:
        """Join each line to a random site, ship-to and product without triggering a Spark action.

        Shuffle joins precede broadcast joins, and products are joined last within their group, so their weekly
        series are never shuffled with the lines. The last shuffle, if any, partitions by ``date_buckets``.
        """
        populations = (self.centres, self.ship_tos, self.products)
        broadcast_dims = [
            population
            for population in populations
            if fits_broadcast(population.members)
        ]
        shuffle_dims = [
            population
            for population in populations
            if not fits_broadcast(population.members)
        ]
        for i, population in enumerate(shuffle_dims + broadcast_dims, start=1):
            lines_df = population.draw_for(
                lines_df,
                rng,
                num_partitions,
                date_buckets if i == len(shuffle_dims) else None,
            )
        return lines_df

    @property
    def is_broadcast(self) -> bool:
        """Whether all dimensions can be broadcast, so that ``draw_for`` needs no shuffle."""
        return all(fits_broadcast(population.members) for population in self)

    def without(self, *product_columns: str) -> "Catalog":
        """Return a copy without the given product columns, which may make the products small enough to broadcast."""
        return self._replace(
            products=self.products._replace(
                members=self.products.members.without(*product_columns)
            )
        )
