"""Publish the marts to the catalog so that dashboards can query them by name without this package.

No data is copied. Each mart snapshot is registered as an external table whose partitions point at the mart's folders,
and a single statement then repoints a view with a stable name at it. Readers always see a complete snapshot, filters
on the service date prune partitions, and a failed refresh leaves the previous snapshot published.
"""

import hashlib
import json

from railclock.plans.warehouse import FINAL_STOPS, STOP_SERIES, Warehouse
from railclock.schemas import ROUTE_KEY
from railclock.sources.folder import Folder
from railclock.sources.table import NULL_PARTITION

PUBLISHED_NAMES = {
    STOP_SERIES: "time_series_train",
    FINAL_STOPS: "on_time_train_instance",
}
PUBLISHED_COLUMNS = {
    STOP_SERIES: ["* EXCEPT (collected_at)"],
    FINAL_STOPS: [
        "train_instance_id",
        "train_id",
        "arrival_eta",
        "arrival_scheduled",
        *ROUTE_KEY,
        "departure_estimated",
        "departure_scheduled",
    ],
}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_mart(warehouse: Warehouse, name: str) -> None:
    """Point the mart's view in the warehouse namespace at the mart's current snapshot."""
    spark = warehouse.spark
    mart = warehouse.marts(name).pinned()
    root = Folder(spark, mart.path).uri()
    folders = mart.version().folders
    view = f"{warehouse.namespace}.{PUBLISHED_NAMES[name]}"
    snapshot_id = hashlib.sha256(
        json.dumps([root, folders], sort_keys=True).encode()
    ).hexdigest()[:16]
    namespace_uri = Folder(spark, f"{warehouse.control_dir}/catalog").uri()
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {warehouse.namespace} LOCATION {_quote_sql_string(namespace_uri)}"
    )
    view_exists = spark.catalog.tableExists(view)
    view_properties = (
        dict(spark.sql(f"SHOW TBLPROPERTIES {view}").collect()) if view_exists else {}
    )
    if view_properties.get("state") == snapshot_id:
        return

    empty_df = mart.read([])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {view}_{snapshot_id} ({empty_df.schema.toNullable().toDDL()}) USING parquet "
        f"PARTITIONED BY ({mart.partition_by}) LOCATION {_quote_sql_string(f'{root}/data')}"
    )
    if folders:
        partitions = (
            f"PARTITION ({mart.partition_by} = {'NULL' if day == NULL_PARTITION else _quote_sql_string(day)}) "
            f"LOCATION {_quote_sql_string(f'{root}/data/{folder}')}"
            for day, (folder,) in folders.items()
        )
        spark.sql(
            f"ALTER TABLE {view}_{snapshot_id} ADD IF NOT EXISTS {' '.join(partitions)}"
        )
    view_query = f"SELECT {', '.join(empty_df.selectExpr(*PUBLISHED_COLUMNS[name]).columns)} FROM {view}_{snapshot_id}"
    spark.sql(f"{'ALTER' if view_exists else 'CREATE'} VIEW {view} AS {view_query}")

    # Keep the previous snapshot for readers that just resolved the view. Dropping the older table deletes no files.
    if view_properties.get("before") not in (None, "", snapshot_id):
        spark.sql(f"DROP TABLE IF EXISTS {view}_{view_properties['before']}")
    spark.sql(
        f"ALTER VIEW {view} SET TBLPROPERTIES ('state' = '{snapshot_id}', 'before' = '{view_properties.get('state', '')}')"
    )
