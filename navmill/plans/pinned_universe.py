"""Pin an incrementally updated store to its initial scheme universe."""

from pyspark.sql import DataFrame

from navmill.errors import InputError
from navmill.sources.warehouse import Warehouse

_TABLE_NAME = "universe"


def get_or_pin_universe(warehouse: Warehouse, universe: DataFrame) -> DataFrame:
    """Return the pinned scheme codes, persisting them on first use.

    Raises ``InputError`` if ``universe`` differs from the pinned codes. The store skips prices for
    all other schemes, so a scheme added later would have incomplete history and incorrect metrics.
    """
    codes = universe.select("scheme_code")
    if not warehouse.has(_TABLE_NAME):
        return warehouse.write(_TABLE_NAME, codes)
    pinned_codes = warehouse.read(_TABLE_NAME)
    added_count = codes.subtract(pinned_codes).count()
    dropped_count = pinned_codes.subtract(codes).count()
    if added_count or dropped_count:
        raise InputError(
            f"The universe has changed since {warehouse.root} was started ({added_count} schemes added, "
            f"{dropped_count} dropped). Start a new store."
        )
    return pinned_codes
