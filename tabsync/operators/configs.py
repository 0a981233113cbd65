"""Operations on the control table, which has one row per load config."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    upper,
    when,
)

from tabsync.functions.columns import any_of
from tabsync.functions.names import is_blank, parse_key_columns, target_name
from tabsync.operators.ordered import PartitionedWindow
from tabsync.operators.skew import with_group_aggregates
from tabsync.schemas import CSV, MYSQL

# Default values for null fields in a request for a new load.
REQUEST_DEFAULTS = {
    "source_system": "CSV",
    "source_database": "",
    "source_schema": "",
    "source_table": "",
    "file_path": "",
    "target_database": "etl_db",
    "target_schema": "etl_data",
    "target_table": "",
    "primary_key": "",
    "load_type": "FULL",
}
TARGET_SYSTEM = "POSTGRES"


def filter_active_configs(configs: DataFrame) -> DataFrame:
    """Return the active configs, with system names uppercased."""
    normalized_systems = {
        name: upper(name) for name in ("source_system", "target_system")
    }
    return configs.where("is_active").drop("is_active").withColumns(normalized_systems)


def filter_active_file_configs(configs: DataFrame) -> DataFrame:
    """Return the active configs that have a CSV source."""
    return filter_active_configs(configs).where(col("source_system") == CSV)


def build_new_configs(configs: DataFrame, requests: DataFrame) -> DataFrame:
    """Build one active config per request, assigning sequential ids after the current maximum in submission order.

    The result has the columns of ``configs``, plus ``cursor_column`` if only ``requests`` has it.
    """
    max_id = configs.agg(coalesce(F.max("config_id"), lit(0))).scalar()
    numbered_requests = PartitionedWindow(requests, [], ["request_id"]).running(
        earlier=(F.sum, lit(1))
    )
    fields = {
        name: coalesce(name, lit(default)) for name, default in REQUEST_DEFAULTS.items()
    }
    fields |= {
        "config_id": max_id + col("earlier") + 1,
        "target_system": lit(TARGET_SYSTEM),
        "is_active": lit(True),
    }
    new_configs = configs.limit(0).unionByName(
        numbered_requests.withColumns(fields), allowMissingColumns=True
    )
    return new_configs.select(
        *(
            name
            for name in new_configs.columns
            if name in (*configs.columns, "cursor_column")
        )
    )


def find_config_conflicts(configs: DataFrame) -> DataFrame:
    """Validate the configs and return one row per config and problem found.

    * ``incomplete``: the source system is unknown or a required field is blank. The other checks skip these configs.
    * ``duplicate``: an older config loads the same source into the same target.
    * ``baseline_clash``: another config uses the same source name for a different file or database.
    * ``key_clash``: another config loads the same target with a different primary key.
    """
    system = upper("source_system")
    location = when(system == CSV, col("file_path")).when(
        system == MYSQL, col("source_database")
    )
    is_incomplete = any_of(
        map(
            is_blank,
            [location, "source_table", "target_schema", "target_table", "primary_key"],
        )
    )
    source = array(system, "source_table")
    target = target_name("target_schema", "target_table")
    normalized_key = array_join(sort_array(parse_key_columns("primary_key")), ",")

    # Each check is a grouping key and a value that should be the same for all configs in the group.
    checks = {
        "duplicate": (concat(source, array(location, target)), lit("")),
        "baseline_clash": (source, location),
        "key_clash": (array(target), normalized_key),
    }
    check_structs = [
        struct(
            lit(problem).alias("problem"),
            group_key.alias("peers"),
            value.alias("claim"),
        )
        for problem, (group_key, value) in checks.items()
    ]
    checks_df = with_group_aggregates(
        configs.where(~is_incomplete).select(
            "config_id", inline(array(*check_structs))
        ),
        ["problem", "peers"],
        ["config_id"],
        oldest=(F.min, "config_id"),
        least=(F.min, "claim"),
        greatest=(F.max, "claim"),
    )
    conflicts_df = checks_df.where(
        "if(problem = 'duplicate', config_id > oldest, least <> greatest)"
    )
    incomplete_df = configs.where(is_incomplete).select(
        "config_id", lit("incomplete").alias("problem")
    )
    return conflicts_df.select("config_id", "problem").unionByName(incomplete_df)
