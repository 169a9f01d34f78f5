"""The paginated API as a data source of Spark.

    spark.dataSource.register(ApiPages)
    pages = (spark.read.format("api_pages").option("url", "https://api.example.org/results")
             .load("/tables/scopes.parquet"))

The path names a Parquet table of scopes: scope_id, code_commune, code_parametre and page_size.
Partitions are planned from the row counts in its footers, one for each scope unless the option
`scopesPerTask` says otherwise; each task reads its own scopes and follows their pages.  `attempts`,
`wait` and `timeout` (in seconds) are those of `rawflow.sources.api`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.dataset as ds
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from rawflow.sources.api import SCHEMA, first_page_url, http_get, walk_scope

_COLUMNS = ["scope_id", "code_commune", "code_parametre", "page_size"]


@dataclass
class ScopeRange(InputPartition):
    """Some neighbouring rows of one row group."""

    group: ds.Fragment
    start: int
    rows: int


class PageReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        if "url" not in options or "path" not in options:
            raise ValueError("give the API's address as option url and the scopes table as path")
        self.url, self.path = options["url"], options["path"]
        self.each = int(options.get("scopespertask", 1))
        self.attempts = int(options.get("attempts", 4))
        self.wait, self.timeout = float(options.get("wait", 1)), float(options.get("timeout", 30))

    def partitions(self) -> list[ScopeRange]:
        groups = [group for file in ds.dataset(self.path, format="parquet").get_fragments()
                  for group in file.split_by_row_group()]
        return [ScopeRange(group, start, self.each) for group in groups
                for start in range(0, group.row_groups[0].num_rows, self.each)]

    def read(self, partition: ScopeRange | None) -> Iterator[tuple]:
        if partition is None:  # a table without scopes
            return
        scopes = partition.group.to_table(columns=_COLUMNS).slice(partition.start, partition.rows)
        for scope_id, commune, parametre, size in zip(*(c.to_pylist() for c in scopes.columns)):
            if commune is not None and parametre is not None:
                yield from walk_scope(scope_id, first_page_url(self.url, commune, parametre, size),
                                      lambda url: http_get(url, self.timeout), self.attempts, self.wait)


class ApiPages(DataSource):
    """One row for each response, with the columns of `rawflow.sources.api.fetch_pages`.  Scopes
    without a commune or a parameter can't be requested and give no rows."""

    @classmethod
    def name(cls) -> str:
        return "api_pages"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PageReader:
        return PageReader(self.options)
