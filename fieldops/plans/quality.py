"""Data-quality reports of the label lookups: which raw values the lookups do not know.

The region and category labels match raw text exactly, so a new spelling or a typo in the
order system silently leaves orders unlabelled.  These reports list the unknown values with
their order counts, so the lookups can be extended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldops.operators.lookups import unknown_values


def unmapped_cities(orders: DataFrame, city_regions: DataFrame) -> DataFrame:
    """City spellings of orders with no region, with how many orders carry each (NULL included)."""
    return unknown_values(orders, "cidade", city_regions, "cidade")


def unclassified_descriptions(orders: DataFrame, service_categories: DataFrame) -> DataFrame:
    """Order descriptions with no service category, with their order counts (NULL included)."""
    return unknown_values(orders, "descricao", service_categories, "descricao")
