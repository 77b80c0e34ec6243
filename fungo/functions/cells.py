"""Parse strings into typed values. The helpers return SQL strings so a wide row can be parsed in one projection."""

from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType

# DataFrame libraries write integer columns that contain nulls as floats, such as 3.0.
_INTEGER_PATTERN = r"^ *([+-]?[0-9]+)(\.0*)? *$"
_DECIMAL_CHARS_PATTERN = r"^[-+0-9.eE ]++$"
STRICT_BOOLEAN_VALUES = ("True", "False")
LENIENT_BOOLEAN_VALUES = (*STRICT_BOOLEAN_VALUES, "true", "false", "1", "0")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def parse_cell(
    cell: str,
    data_type: DataType,
    boolean_values: tuple[str, ...] = LENIENT_BOOLEAN_VALUES,
) -> str:
    """Return SQL that casts the string ``cell`` to ``data_type``. Invalid values, NaN and infinity become null."""
    if isinstance(data_type, LongType):
        return f"coalesce(try_cast({cell} AS BIGINT), try_cast(regexp_extract({cell}, r'{_INTEGER_PATTERN}') AS BIGINT))"
    if isinstance(data_type, DoubleType):
        # The cast also accepts Java literals such as 1.5d and 0x1p3, so the pattern rejects them.
        cast_sql = f"try_cast({cell} AS DOUBLE)"
        return f"if({cell} RLIKE r'{_DECIMAL_CHARS_PATTERN}' AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
    if isinstance(data_type, BooleanType):
        return f"if({cell} IN {boolean_values}, try_cast({cell} AS BOOLEAN), NULL)"
    return f"try_cast({cell} AS {data_type.simpleString()})"
