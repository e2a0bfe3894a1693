"""REST extraction as a Python Data Source: one partition per entity URL.

``spark.read.format("marketplace_rest")`` fetches every requested endpoint on
the executors with HTTP basic authentication and returns one row per
response (endpoint, http_status, body). Any status other than 200 fails the
read, as a load must not continue on partial data. The transport is
pluggable with the ``transport`` option (``module:function`` taking url,
user, password and returning (status, text)), so tests and replays need no
server. Connection settings always come from the caller.
"""

from __future__ import annotations

import base64
import importlib
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

ENDPOINTS = ("/orders/", "/order_items/", "/payments/", "/products/", "/sellers/", "/users/", "/feedback/")


class HttpError(RuntimeError):
    """The API answered with an error status."""


def http_get(url: str, user: str, password: str) -> tuple[int, str]:
    """GET ``url`` with basic authentication; returns (status, text)."""
    token = base64.b64encode(f"{user}:{password}".encode()).decode()
    req = urllib.request.Request(url, headers={"Authorization": f"Basic {token}"})
    try:
        with urllib.request.urlopen(req, timeout=60) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def recorded_responses(url: str, user: str, password: str) -> tuple[int, str]:
    """Transport that replays captured responses instead of calling the API.

    ``url`` is ``<Parquet table of responses><endpoint>``; the table has the
    columns endpoint, fetched_at, http_status and body. The latest successful
    response of the endpoint is returned, or 404 when there is none.
    """
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    path, endpoint = url.split(".parquet", 1)
    table = pq.read_table(path + ".parquet", filters=[("endpoint", "=", endpoint), ("http_status", "=", 200)])
    if table.num_rows == 0:
        return 404, ""
    latest = pc.indices_nonzero(pc.equal(table["fetched_at"], pc.max(table["fetched_at"]))).to_pylist()[0]
    return 200, table["body"][latest].as_py()


class EndpointPartition(InputPartition):
    def __init__(self, endpoint: str):
        super().__init__(endpoint)
        self.endpoint = endpoint


class RestReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        names = self.options.get("endpoints", ",".join(ENDPOINTS))
        return [EndpointPartition(e.strip()) for e in names.split(",") if e.strip()]

    def read(self, partition):
        spec = self.options.get("transport")
        if spec:
            module, name = spec.split(":")
            fetch = getattr(importlib.import_module(module), name)
        else:
            fetch = http_get
        url = self.options.get("url", "").rstrip("/") + partition.endpoint
        status, body = fetch(url, self.options.get("user", ""), self.options.get("password", ""))
        if status != 200:
            raise HttpError(f"GET {url} returned {status}")
        yield (partition.endpoint, int(status), body)


class MarketplaceRest(DataSource):
    @classmethod
    def name(cls):
        return "marketplace_rest"

    def schema(self):
        return "endpoint string, http_status int, body string"

    def reader(self, schema):
        return RestReader(self.options)


def register(spark) -> None:
    """Register the source and make this package importable by Python workers."""
    from emporion.context import ship_package

    ship_package(spark)
    spark.dataSource.register(MarketplaceRest)
