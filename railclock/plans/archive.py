"""Archive files from the landing folders so that they are not loaded twice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit, substring_index

from railclock.operators.joins import null_safe_join
from railclock.sources.lake import ARCHIVE_DIR, LANDING_DIR, Lake
from railclock.sources.scratch import materialize


def _with_target_path(listing: DataFrame, target_dir: str) -> DataFrame:
    return listing.withColumn(
        "target", concat(lit(f"{target_dir}/"), substring_index("file_path", "/", -1))
    )


def archive_consumed(lake: Lake, listing: DataFrame) -> None:
    """Archive exactly the landing files in ``listing``. This operation is idempotent."""
    lake.move(_with_target_path(listing, ARCHIVE_DIR))


def archive_prefix(
    lake: Lake, prefix: str = LANDING_DIR, target_dir: str = ARCHIVE_DIR
) -> DataFrame:
    """Move every ``.json`` file whose path starts with ``prefix`` into ``target_dir``, keeping its base name.

    Existing files are overwritten. If several files share a base name, only the one with the greatest path is kept.
    Returns each target's ``file_path``, the ``source_path`` of its content and ``n_moved``.
    """
    target_dir = target_dir.strip("/")
    files = _with_target_path(lake.files(prefix), target_dir).filter(
        "endswith(file_path, '.json') AND file_path != target"
    )
    targets = files.groupBy("target").agg(
        expr("max(file_path) AS source_path"), expr("count(*) AS n_moved")
    )
    moves = materialize(null_safe_join(files, targets, ["target"]), "moves")
    selected_files = moves.filter("file_path = source_path")
    # Remove superseded files first. Otherwise a retry after a failure could overwrite the selected file with one of them.
    lake.move(
        moves.filter("file_path != source_path").withColumn(
            "target", lit(None).cast("string")
        )
    )
    lake.move(selected_files)
    return selected_files.selectExpr("target AS file_path", "source_path", "n_moved")
