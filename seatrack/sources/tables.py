"""Reading stored tables by path, and the named tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in ``folder``: a ``<name>.<fmt>`` file or folder."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | str | None = None,
    optional: bool = False,
) -> DataFrame:
    """Batch scan of a stored table.

    With ``optional=True`` a missing path gives an empty DataFrame of ``schema``
    (which must then be given) instead of an error; any other failure still raises.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as exc:
        missing = "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)
        if optional and missing:
            if schema is None:
                raise ValueError("an optional table needs a schema for its empty form") from exc
            return spark.createDataFrame([], schema)
        raise


class DataFolder:
    """The named tables of one folder, read lazily and at most once per instance.

    Names: ``ais_log`` (the frame log), ``feed_capture`` (frames as received),
    ``vessel_positions``, ``position_history`` and ``ship_static`` (conformed silver tables),
    ``flag_registry`` and ``port_aliases`` (lookup dimensions).
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.folder, name, self.fmt), self.fmt)

    @cached_property
    def ais_log(self) -> DataFrame:
        return self.table("ais_log")

    @cached_property
    def feed_capture(self) -> DataFrame:
        return self.table("feed_capture")

    @cached_property
    def vessel_positions(self) -> DataFrame:
        return self.table("vessel_positions")

    @cached_property
    def position_history(self) -> DataFrame:
        return self.table("position_history")

    @cached_property
    def ship_static(self) -> DataFrame:
        return self.table("ship_static")

    @cached_property
    def flag_registry(self) -> DataFrame:
        return self.table("flag_registry")

    @cached_property
    def port_aliases(self) -> DataFrame:
        return self.table("port_aliases")
