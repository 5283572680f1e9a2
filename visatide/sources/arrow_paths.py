"""Resolve Spark file URIs to Arrow file systems on executors."""

from __future__ import annotations

import re
import string
import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system (local mount, HDFS, S3, GCS or Azure) and path for a fully qualified URI."""
    return FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", uri), string.punctuation)
    )
