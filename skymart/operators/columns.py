"""Resolve and cast the columns of a source table by name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, NumericType, StringType, StructType

from skymart.functions.numbers import null_if_missing, parse_int, truncate_to_int


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: Sequence[str]) -> None:
        super().__init__(f"The input lacks required columns: {', '.join(missing)}")
        self.missing = tuple(missing)


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def exact_col(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def trim_column_names(rows: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from the column names."""
    return rows.toDF(*(name.strip() for name in rows.columns))


def find_column(rows: DataFrame, name: str) -> str | None:
    """Return the first column name matching `name`, ignoring case and surrounding whitespace."""
    return next(
        (column for column in rows.columns if column.strip().lower() == name.lower()),
        None,
    )


def resolve_columns(rows: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the matching columns aliased to `names`. Raises before any job runs if any is missing."""
    resolved = {name: find_column(rows, name) for name in names}
    missing = [name for name in names if resolved[name] is None]
    if missing:
        raise MissingColumnsError(missing)
    return [exact_col(resolved[name]).alias(name) for name in names]


def conform_to_schema(
    rows: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then the `schema` columns cast to their types, resolving by name.

    Strings and fractional numbers are truncated to integers, or become null if that is not possible.
    """
    selected = rows.select(*resolve_columns(rows, [*keep, *schema.names]))
    source_schema = selected.schema
    return selected.withColumns(
        {
            field.name: _cast_column(
                F.col(field.name), source_schema[field.name].dataType, field.dataType
            )
            for field in schema
            if source_schema[field.name].dataType != field.dataType
        }
    )


def _cast_column(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(target_type, IntegerType) and isinstance(source_type, StringType):
        return parse_int(value)
    if isinstance(target_type, IntegerType) and isinstance(source_type, NumericType):
        return truncate_to_int(value)
    return value.cast(target_type)


def nullify_missing_markers(
    rows: DataFrame, subset: Sequence[str] | None = None
) -> DataFrame:
    """Replace markers such as NA with null in all string columns, or only those in `subset`."""
    return rows.withColumns(
        {
            field.name: null_if_missing(exact_col(field.name))
            for field in rows.schema
            if isinstance(field.dataType, StringType)
            and (subset is None or field.name in subset)
        }
    )
