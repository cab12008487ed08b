"""Small hand-built source tables for unit tests."""

from __future__ import annotations

from fieldops.schemas import SOURCE_SCHEMAS
from fieldops.sources.warehouse import Sources


def table(spark, name: str, rows: list[dict]):
    schema = SOURCE_SCHEMAS[name]
    names = [f.name for f in schema.fields]
    for row in rows:
        unknown = set(row) - set(names)
        assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def sources(spark, **tables) -> Sources:
    names = (
        "service_orders", "tickets", "subscriber_plans", "prospect_plans", "prospect_accounts",
        "city_regions", "service_categories",
    )
    return Sources(*[table(spark, n, tables.get(n, [])) for n in names])
