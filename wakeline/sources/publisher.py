"""Publishers: download sources for the daily archives."""

import http.client
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from http import HTTPStatus
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from wakeline.sources import storage
from wakeline.sources.folders import DataFolders, map_files

_RESPONSE_SCHEMA = "path string, http_status int, size_bytes bigint"
_CHUNK_BYTES = 1 << 20
_NETWORK_ERRORS = (
    urllib.error.URLError,
    http.client.HTTPException,
    ConnectionError,
    TimeoutError,
)


class Publisher(Protocol):
    """Interface for downloading archives."""

    def download(self, requests: DataFrame, folders: DataFolders) -> DataFrame:
        """Request each ``url`` and, on status 200, write the response body to ``path``.

        Returns ``path``, ``http_status`` and, for saved files, ``size_bytes``. Downloads are lazy
        and run when the result is evaluated.
        """


@dataclass(frozen=True)
class WebPublisher:
    """Downloads from a web server on the executors, using a limited number of connections.

    Each response is streamed to a temporary file, so a partial download is never mistaken for a
    complete one. A request whose connection keeps failing is reported with a null status.
    """

    connections: int = 16
    timeout_s: float = 30.0
    attempts: int = 3

    def download(self, requests: DataFrame, folders: DataFolders) -> DataFrame:
        def download_file(url: str, path: str) -> Iterator[tuple]:
            yield path, *self.save(url, folders.locate(path))

        return map_files(
            requests.select("url", "path").repartition(self.connections),
            download_file,
            _RESPONSE_SCHEMA,
        )

    def save(self, url: str, location: str) -> tuple[int | None, int | None]:
        """Download one URL with retries, and return the HTTP status and number of bytes written."""
        status = None
        for _ in range(self.attempts):
            try:
                return HTTPStatus.OK.value, self._copy(url, location)
            except urllib.error.HTTPError as error:
                status = error.code
                if status < HTTPStatus.INTERNAL_SERVER_ERROR:
                    break
            except _NETWORK_ERRORS:
                status = None
        return status, None

    def _copy(self, url: str, location: str) -> int:
        with (
            urllib.request.urlopen(url, timeout=self.timeout_s) as response,
            storage.atomic_file(location) as stream,
        ):
            size = sum(
                map(stream.write, iter(lambda: response.read(_CHUNK_BYTES), b""))
            )
            if size < int(response.headers.get("Content-Length", 0)):
                raise ConnectionError(f"{url} broke off after {size} bytes")
        return size


@dataclass(frozen=True)
class TablePublisher:
    """A mirror backed by a table of ``url``, ``http_status`` and ``content``."""

    served: DataFrame

    def bodies(self) -> DataFrame:
        """Return the ``url`` and ``content`` of every response with status 200."""
        available = self.served.filter(col("http_status") == HTTPStatus.OK.value)
        return available.select("url", coalesce("content", lit(b"")).alias("content"))

    def with_answers(self, requests: DataFrame) -> DataFrame:
        """Add each ``url``'s ``http_status`` (404 if unknown) and, on status 200, its ``body``."""
        status = coalesce("http_status", lit(HTTPStatus.NOT_FOUND.value))
        body = when(status == HTTPStatus.OK.value, coalesce("body", lit(b"")))
        responses = self.served.select(
            "url", "http_status", col("content").alias("body")
        )
        return requests.join(responses, "url", "left").withColumns(
            {"http_status": status, "body": body}
        )

    def download(self, requests: DataFrame, folders: DataFolders) -> DataFrame:
        def save_response(
            path: str, status: int, body: bytes | None
        ) -> Iterator[tuple]:
            if body is not None:
                with storage.atomic_file(folders.locate(path)) as stream:
                    stream.write(body)
            yield path, status, None if body is None else len(body)

        responses = self.with_answers(requests.select("url", "path"))
        return map_files(
            responses.select("path", "http_status", "body"),
            save_response,
            _RESPONSE_SCHEMA,
        )
