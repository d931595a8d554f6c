"""File system access from executor tasks, where only PyArrow is available, using the session's storage settings."""

import sys
from collections.abc import Mapping
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark import cloudpickle

S3_CONF_PREFIX = "fs.s3a."
# Maps Hadoop S3A config keys to the equivalent PyArrow options.
_S3_OPTION_NAMES = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def _build_s3_options(bucket: str, settings: Mapping[str, str]) -> dict[str, str]:
    def get_setting(key: str) -> str:
        return settings.get(f"bucket.{bucket}.{key}", settings.get(key, "")).strip()

    options = {
        option: get_setting(key)
        for key, option in _S3_OPTION_NAMES.items()
        if get_setting(key)
    }
    if endpoint := options.get("endpoint_override"):
        scheme, _, options["endpoint_override"] = endpoint.rpartition("://")
        options["scheme"] = scheme or (
            "http"
            if get_setting("connection.ssl.enabled").lower() == "false"
            else "https"
        )
    return options


class StorageLocation:
    """A directory URI and the S3 settings for its bucket. Keys in ``s3_settings`` omit ``S3_CONF_PREFIX``.

    Other file systems, and S3 without explicit settings, use the executor host's default credentials.
    """

    def __init__(self, uri: str, s3_settings: Mapping[str, str] | None = None):
        scheme, _, self._rest = uri.partition(":")
        self._scheme = "s3" if scheme == "s3a" else scheme
        self._bucket = urlsplit(uri).netloc
        self._options = (
            _build_s3_options(self._bucket, s3_settings or {})
            if self._scheme == "s3"
            else {}
        )

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and the directory's path within it."""
        if not self._options:
            return fs.FileSystem.from_uri(
                f"{self._scheme}:{quote(self._rest, safe='/:@')}"
            )
        location_keys = self._options.keys() & {"region", "endpoint_override"}
        region_options = (
            {} if location_keys else {"region": fs.resolve_s3_region(self._bucket)}
        )
        return fs.S3FileSystem(**self._options, **region_options), self._rest.lstrip(
            "/"
        )


# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
