"""Opening files and folders of any store by the address that Spark uses for it."""

from __future__ import annotations

import re

from pyarrow import fs


def store_address(uri: str) -> str:
    """The address under Arrow's scheme names: ``s3a://`` and ``s3n://`` are ``s3://`` there, ``wasbs://`` is ``abfss://``."""
    uri = re.sub(r"^s3[an]://", "s3://", uri)
    uri = re.sub(r"^wasbs?://([^@/]+)@([^./]+)\.blob\.", r"abfss://\1@\2.dfs.", uri)
    return re.sub(r"^file:/+", "/", uri)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it.

    Credentials come from the environment or the machine's role, as in the
    store's own command-line tools.
    """
    return fs.FileSystem.from_uri(store_address(uri))
