"""Raw shop exports: explicit schemas and readers.

Every raw column is text, except the landing timestamp ``loaded_at``. Types
are never inferred: a dialling code such as ``+49`` must stay text and the
country code ``NA`` must not turn into NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDERS = "shop_orders"
CUSTOMERS = "shop_customers"
OLD_CUSTOMERS = "old_customers"
REGIONS = "country_regions"
DIALLING = "dialling_codes"
NOTES = "issue_notes"
VISITS = "order_visits"

ORDER_TEXT_COLUMNS = [
    "user_id", "order_id", "purchase_ts", "ship_ts", "product_name", "product_id",
    "usd_price", "marketing_channel", "purchase_platform", "account_creation_method",
    "country_code",
]
CUSTOMER_COLUMNS = [
    "user_id", "name", "address", "email", "phone_number", "birth_date",
    "registration_date", "bonus_member",
]
REGION_COLUMNS = ["country_code", "region"]
DIALLING_COLUMNS = ["country_code", "phone_code"]
VISIT_COLUMNS = ["order_id", "referrer", "landing_page"]
NOTE_COLUMNS = ["table_name", "column_name", "rule", "impact", "action"]


def _text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_SCHEMAS: dict[str, T.StructType] = {
    ORDERS: T.StructType(
        _text_schema(ORDER_TEXT_COLUMNS).fields
        + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
    ),
    CUSTOMERS: _text_schema(CUSTOMER_COLUMNS),
    OLD_CUSTOMERS: _text_schema(CUSTOMER_COLUMNS),
    REGIONS: _text_schema(REGION_COLUMNS),
    DIALLING: _text_schema(DIALLING_COLUMNS),
    NOTES: _text_schema(NOTE_COLUMNS),
    VISITS: _text_schema(VISIT_COLUMNS),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one exported table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw export with its explicit schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_raw_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files with a header line as text columns, every value as written.

    ``path`` is a file or a folder of files that share one header. The separator, ``;`` or
    ``,``, is the one that splits the header into ``columns``, which may come in any order;
    other headers are refused. An empty field is empty text. Quoted values may hold
    separators, quotes and line breaks, so a file is read by one task: deliver large exports
    as many files.
    """
    header = spark.read.text(path).first()
    line = header[0].lstrip("\ufeff") if header else ""
    for sep in (";", ","):
        names = [name.strip('"') for name in line.split(sep)]
        if sorted(names) == sorted(columns):
            break
    else:
        raise ValueError(f"{path}: the header {line!r} does not name the columns {columns}")
    table = (spark.read.schema(_text_schema(names))
             .options(header=True, enforceSchema=False, sep=sep, escape='"', multiLine=True,
                      mode="FAILFAST").csv(path))
    return table.select(*[F.coalesce(c, F.lit("")).alias(c) for c in columns])


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique 64-bit row identity so identical rows stay distinguishable.

    The id depends on the input split, so land the result (see
    :func:`scrubjay.sources.storage.land`) before anything relies on it.
    """
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def stream_source_path(path: str) -> str:
    """Path form accepted by the streaming file source.

    A table stored as a directory is used as is. A table stored as a single
    local file is turned into a glob that matches only that file, since the
    file source lists a directory or a pattern, not one file.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, f"[{tail[0]}]{tail[1:]}")
    return path


def read_order_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """The raw order export read as a stream of new files."""
    reader = spark.readStream.schema(RAW_SCHEMAS[ORDERS])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(table_path(tables_dir, ORDERS)))
