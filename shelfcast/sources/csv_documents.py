"""Parse CSV files with headers directly from a table that stores one whole file per row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, get, posexplode, size, when

from shelfcast.execution import with_columns_once
from shelfcast.functions.csv_text import (
    parse_record,
    has_field_count,
    split_fields,
    split_records,
    unquote,
)
from shelfcast.functions.parsing import null_if_missing, parse_field
from shelfcast.operators.inference import narrowest_type, type_rank


def parse_documents(
    files: DataFrame, content_col: str, fields: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    """Parse each record with the expected field count into a row of the file's ``keys`` and the typed ``fields``.

    Missing and unparseable values become null. Null, empty and header-only files produce no rows.
    """
    records = files.select(
        *keys,
        posexplode(split_records(col(content_col))).alias("_record_no", "_record")
    )
    record = col("_record")
    records = records.filter(
        (col("_record_no") > 0) & has_field_count(record, len(fields), strict=False)
    )
    parsed = with_columns_once(records, {"_texts": parse_record(record, fields)})
    return parsed.select(
        *keys,
        *[
            parse_field(col("_texts")[name], data_type).alias(name)
            for name, data_type in fields.items()
        ]
    )


def infer_document_types(
    files: DataFrame, content_col: str, keys: Sequence[str]
) -> DataFrame:
    """Infer each file's schema independently, using all records whose field count matches the header.

    Returns ``column_no``, ``column_name``, ``data_type``, ``n_records`` and ``n_missing`` per column.
    """
    documents = with_columns_once(files, {"_records": split_records(col(content_col))})
    documents = with_columns_once(
        documents, {"_header": split_fields(get("_records", 0))}
    )
    records = documents.select(
        *keys, "_header", posexplode("_records").alias("_record_no", "_record")
    )
    records = with_columns_once(records, {"_parts": split_fields(col("_record"))})
    # Keep the header row so that header-only files still report their columns.
    cells = records.filter(size("_parts") == size("_header")).select(
        *keys, "_header", "_record_no", posexplode("_parts").alias("_index", "_field")
    )
    cells = with_columns_once(cells, {"_text": null_if_missing(unquote(col("_field")))})
    is_data = col("_record_no") > 0
    text = col("_text")
    index = col("_index")
    return cells.groupBy(
        *keys,
        (index + 1).cast("bigint").alias("column_no"),
        unquote(col("_header")[index]).alias("column_name")
    ).agg(
        narrowest_type(when(is_data, type_rank(text))).alias("data_type"),
        count_if(is_data).alias("n_records"),
        count_if(is_data & text.isNull()).alias("n_missing"),
    )
