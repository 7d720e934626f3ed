"""Readers for the raw feeds, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bargrade.schemas import TABLES


class Tables:
    """Reads the raw tables stored under one folder as ``<root>/<name>.<format>``.

    Parquet is the default; CSV and JSON folders with the same layout read with the same
    declared schemas, so a feed can switch format without changing any operator.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        if fmt not in ("parquet", "csv", "json"):
            raise ValueError(f"unsupported format {fmt!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(f"unknown table {name!r}")
        reader = self.spark.read.schema(TABLES[name])
        if self.fmt == "csv":
            reader = reader.option("header", True)
        return reader.format(self.fmt).load(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.read(name)
        raise AttributeError(name)
