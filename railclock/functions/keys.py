"""Surrogate keys for the star schema, computed as non-negative hashes of the natural keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from railclock.schemas import RUN_KEY

_NON_NEGATIVE_MASK = 2**63 - 1

NATURAL_KEY_COLUMNS = {
    "train_instance_id": RUN_KEY,
    "train_stop_id": ["train_id", "stop_number", "station_code"],
    "train_stop_record_id": [*RUN_KEY, "stop_number", "collected_at"],
}


def surrogate_key(*columns: str) -> Column:
    """Hash typed values rather than strings to avoid time zone dependence and ambiguous concatenation.

    ``xxhash64`` skips nulls, so a null flag follows each value to distinguish (null, 'a') from ('a', null).
    """
    hash_args = ", ".join(f"`{column}`, `{column}` IS NULL" for column in columns)
    return expr(f"xxhash64({hash_args}) & {_NON_NEGATIVE_MASK}")


def surrogate_key_columns(*key_names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping for the given surrogate keys in ``NATURAL_KEY_COLUMNS``."""
    return {name: surrogate_key(*NATURAL_KEY_COLUMNS[name]) for name in key_names}
