"""Type inference for text columns, decided by every value and not by a sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, every, lit, when

from shelfcast.functions.parsing import (
    parse_boolean,
    parse_decimal,
    parse_float,
    parse_integer,
)
from shelfcast.functions.values import name_at, named

# The types that text can take, narrowest first, and their names in reports.
RANKED_TYPES = ("bigint", "double", "string")
TYPE_LABELS = {
    "bigint": "int64",
    "double": "float64",
    "boolean": "bool",
    "string": "string",
}


def type_rank(text: Column) -> Column:
    """The index of the narrowest type that holds a value. As in pandas, a gap needs a float column."""
    return (
        when(parse_integer(text).isNotNull(), 0)
        .when(text.isNull() | parse_decimal(text).isNotNull(), 1)
        .otherwise(2)
    )


def narrowest_type(rank: Column) -> Column:
    """Aggregate: the narrowest type that holds values of all these ranks; text if there are none."""
    return coalesce(name_at(RANKED_TYPES, F.max(rank)), lit("string"))


def infer_types(text: DataFrame, special_values: bool = False) -> dict[str, str]:
    """The narrowest type of each column of an all-text table, found in one pass. A plain cast then converts it.

    With ``special_values``, infinities count as numbers and a column of true and false is boolean.
    """

    def type_of(value: Column) -> Column:
        if not special_values:
            return narrowest_type(type_rank(value))
        return (
            when(every(parse_integer(value).isNotNull()), "bigint")
            .when(every(value.isNull() | parse_float(value).isNotNull()), "double")
            .when(every(value.isNull() | parse_boolean(value).isNotNull()), "boolean")
            .otherwise("string")
        )

    types = [type_of(named(name)) for name in text.columns]
    return (
        dict(zip(text.columns, text.agg(*types).first(), strict=True)) if types else {}
    )


def label_types(df: DataFrame) -> DataFrame:
    """Write the column ``data_type`` with the type names of profile reports."""
    return df.replace(TYPE_LABELS, subset=["data_type"])
