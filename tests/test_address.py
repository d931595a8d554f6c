"""Test that tasks access storage using the session's config. Credentials and hosts are fake; no host is contacted."""

import subprocess
import sys
from functools import partial

from pyspark import cloudpickle

from railclock.sources import object_tasks
from railclock.sources.address import StorageLocation
from railclock.sources.folder import get_storage_location

S3_SETTINGS = {
    "access.key": "general-id",
    "secret.key": "general-secret",
    "endpoint": "store.invalid:9000",
    "endpoint.region": "nowhere-1",
    "bucket.lake.secret.key": "lake-secret",
    "bucket.lake.endpoint": "http://lake.invalid",
}


def resolve_path_and_options(location: StorageLocation) -> tuple[str, ...]:
    filesystem, path = location.open()
    (options,) = filesystem.__reduce__()[1]
    return path, *(
        options[name]
        for name in (
            "access_key",
            "secret_key",
            "scheme",
            "endpoint_override",
            "region",
        )
    )


def test_filesystem_uses_session_config_with_per_bucket_overrides(spark):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for name, value in S3_SETTINGS.items():
        hadoop_conf.set(f"fs.s3a.{name}", value)
    try:
        lake_location = get_storage_location(spark, "s3a://lake/a b")
        other_location = get_storage_location(spark, "s3a://other")
    finally:
        for name in S3_SETTINGS:
            hadoop_conf.unset(f"fs.s3a.{name}")
    assert resolve_path_and_options(lake_location) == (
        "lake/a b",
        "general-id",
        "lake-secret",
        "http",
        "lake.invalid",
        "nowhere-1",
    )
    assert resolve_path_and_options(other_location) == (
        "other",
        "general-id",
        "general-secret",
        "https",
        "store.invalid:9000",
        "nowhere-1",
    )


def test_serialized_location_excludes_unused_credentials():
    assert b"lake-secret" not in cloudpickle.dumps(
        StorageLocation("s3a://other/x", S3_SETTINGS)
    )
    assert b"general-secret" not in cloudpickle.dumps(
        StorageLocation("file:/lake", S3_SETTINGS)
    )


def test_task_writes_files_without_package_installed(tmp_path):
    lake_location, annex_location = (
        StorageLocation((tmp_path / name).as_uri()) for name in ("lake", "annex")
    )
    task = partial(
        object_tasks.put_files, lake_location, annex_location, [("a.json", b"[]")]
    )
    runner_script = "import pickle, sys; sys.modules['railclock'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", runner_script],
        input=cloudpickle.dumps(task),
        cwd=tmp_path,
        check=True,
    )
    assert (tmp_path / "lake/a.json").read_bytes() == b"[]"
